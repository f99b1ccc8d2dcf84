-- The days of each agency's history, listed one by one and grouped by month.
-- uses: dated_portal
SELECT agency, strftime(day, '%Y%m') AS file_month,
       min(day) AS window_start, max(day) + INTERVAL 1 DAY AS window_end
FROM (
    SELECT agency,
           unnest(generate_series(min(created)::DATE, max(created)::DATE, INTERVAL 1 DAY)) AS day
    FROM dated_portal
    GROUP BY agency
)
GROUP BY ALL
