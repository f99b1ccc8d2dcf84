-- Records and distinct keys by day and agency.
SELECT created::DATE AS created_day, agency, count(*) AS records, count(DISTINCT unique_key) AS n,
       max(created) AS newest_record
FROM (SELECT *, parsed_time(created_date) AS created FROM raw_requests)
WHERE unique_key IS NOT NULL AND created IS NOT NULL
GROUP BY ALL
