-- uses: clean_requests
SELECT *, complaints - lag(complaints) OVER (ORDER BY month) AS change_vs_prev
FROM (
    SELECT left(created_date::VARCHAR, 7) AS month, count(*) AS complaints
    FROM clean_requests
    GROUP BY ALL
)
