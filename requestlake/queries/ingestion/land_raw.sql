-- The trailing year under the portal's own row numbers.
-- uses: window_scan
SELECT file_month, row_id AS source_pos, * EXCLUDE (row_id, file_month) FROM window_scan
