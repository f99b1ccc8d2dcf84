-- The log of the yearly pull into an empty raw layer.
-- uses: window_scan
SELECT *, 'landed' AS action, NULL::VARCHAR AS existing_file,
       (SELECT count(*) FROM window_scan s WHERE s.file_month = w.file_month) AS rows_landed
FROM (
    SELECT strftime(day, '%Y%m') AS file_month,
           min(day) AS window_start, max(day) + INTERVAL 1 DAY AS window_end
    FROM range(TIMESTAMP '2024-08-12', TIMESTAMP '2025-08-12', INTERVAL 1 DAY) days(day)
    GROUP BY ALL
) w
