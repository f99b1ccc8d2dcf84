-- The raw layer after the yearly pull, apart from the stamped file names.
-- uses: window_scan
SELECT file_month,
       row_number() OVER (PARTITION BY file_month ORDER BY unique_key NULLS LAST, row_id) - 1
           AS source_pos,
       * EXCLUDE (row_id, file_month)
FROM window_scan
