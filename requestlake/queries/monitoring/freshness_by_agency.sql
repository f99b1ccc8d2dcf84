-- uses: clean_requests
SELECT * EXCLUDE (age), sign(age) * floor(abs(age) / 864e6 + 0.5) / 100 + 0.0 AS age_days
FROM (
    SELECT if(grouping(agency) = 1, 'all', 'agency') AS scope, agency, count(*) AS n,
           max(created_date) AS newest_record,
           epoch_us(TIMESTAMP '2025-07-23') - epoch_us(newest_record) AS age
    FROM clean_requests
    GROUP BY ROLLUP (agency)
)
