-- uses: clean_requests
SELECT *
FROM (SELECT complaint_type_norm, count(unique_key) AS n FROM clean_requests GROUP BY ALL)
QUALIFY row_number() OVER (ORDER BY n DESC, complaint_type_norm) <= 10
