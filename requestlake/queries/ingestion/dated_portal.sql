-- Portal rows whose creation date is a real time.
SELECT *, parsed_time(created_date) AS created, strftime(created, '%Y%m') AS file_month
FROM portal_requests
WHERE created IS NOT NULL
