-- The five newest portal rows.
-- uses: dated_portal
SELECT row_number() OVER (ORDER BY created DESC, unique_key NULLS LAST, row_id) - 1 AS slice_pos,
       * EXCLUDE (created, file_month)
FROM dated_portal
QUALIFY slice_pos < 5
