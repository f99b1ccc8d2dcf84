-- uses: clean_requests
SELECT file_month, count(*) AS n FROM clean_requests GROUP BY ALL
