-- Both coordinates of every raw record.
SELECT source_file, source_pos,
       parsed_number(latitude) AS latitude, parsed_number(longitude) AS longitude
FROM raw_requests
