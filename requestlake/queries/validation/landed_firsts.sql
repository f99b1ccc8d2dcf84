-- The record that claims each key among the landed files alone.
-- uses: read_raw_files
SELECT DISTINCT ON (unique_key) *
FROM read_raw_files
WHERE unique_key IS NOT NULL AND created_date IS NOT NULL
ORDER BY source_file, source_pos
