-- Both dates of every raw record.
SELECT source_file, source_pos,
       parsed_time(created_date) AS created_date, parsed_time(closed_date) AS closed_date
FROM raw_requests
