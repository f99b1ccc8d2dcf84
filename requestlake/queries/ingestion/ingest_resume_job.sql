-- The log of a yearly pull over the existing raw layer.
-- uses: trailing_year
SELECT file_month, window_start, window_end, if(name IS NULL, 'landed', 'skipped') AS action,
       name AS existing_file, if(name IS NULL, rows_landed, 0) AS rows_landed
FROM trailing_year
LEFT JOIN (SELECT file_month, min(source_file) AS name FROM raw_requests GROUP BY ALL)
    USING (file_month)
