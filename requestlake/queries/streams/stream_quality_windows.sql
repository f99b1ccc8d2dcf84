-- Every dated portal row, counted in each of its 30 periods.
-- uses: dated_portal
WITH records AS (SELECT *, '' AS source_file, row_id AS source_pos FROM dated_portal)
SELECT window_start, window_start + INTERVAL 30 DAY AS window_end, count(*) AS n,
       100 * avg(flag_sentinel_borough::INTEGER) AS pct_sentinel_borough,
       100 * avg(flag_missing_descriptor::INTEGER) AS pct_missing_descriptor,
       100 * avg(flag_missing_coords::INTEGER) AS pct_missing_coords,
       100 * avg(flag_closed_before_created::INTEGER) AS pct_closed_before_created
FROM (
    SELECT *, (created_date::DATE - unnest(range(30))::INTEGER)::TIMESTAMP AS window_start
    FROM conformed(records, '2025-08-12 19:00:00')
)
GROUP BY window_start
