-- The size of each month before and after two months are pulled again.
-- uses: clean_requests, dated_portal
WITH staying AS (SELECT * FROM clean_requests WHERE file_month NOT IN ('202503', '202507')),
pulled AS (
    SELECT DISTINCT ON (unique_key) *
    FROM dated_portal ANTI JOIN staying USING (unique_key)
    WHERE unique_key IS NOT NULL AND file_month IN ('202503', '202507')
    ORDER BY row_id
)
SELECT file_month, file_month IN ('202503', '202507') AS replaced,
       count(*) FILTER (NOT later) AS rows_before, count(*) FILTER (later) AS rows_after,
       count(closed_date) FILTER (later) AS closed_after
FROM (
    SELECT file_month, closed_date, false AS later FROM clean_requests
    UNION ALL SELECT file_month, closed_date, true FROM staying
    UNION ALL SELECT file_month, parsed_time(closed_date), true FROM pulled
)
GROUP BY file_month
