-- The log of a yearly pull that follows one made in July.
-- uses: trailing_year
SELECT file_month, window_start, window_end,
       if(file_month > '202507', 'landed', 'skipped') AS action,
       if(file_month > '202507', rows_landed, 0) AS rows_landed
FROM trailing_year
