-- The month windows of every requested range, with their sizes.
-- uses: dated_portal
SELECT range_id, w.file_month, window_start, window_end,
       w.file_month IN (SELECT file_month FROM raw_requests) AS already_landed,
       count(created) AS source_rows, count(created) // 50000 + 1 AS pages
FROM (
    SELECT range_id, strftime(month, '%Y%m') AS file_month,
           greatest(range_start, month) AS window_start,
           least(range_end, month + INTERVAL 1 MONTH) AS window_end
    FROM (
        SELECT *, unnest(range(date_trunc('month', range_start), range_end, INTERVAL 1 MONTH))
                      AS month
        FROM pull_ranges
        WHERE range_start < range_end
    )
) w
LEFT JOIN dated_portal ON created >= window_start AND created < window_end
GROUP BY range_id, w.file_month, window_start, window_end
