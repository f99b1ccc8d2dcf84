-- The record that claims each key.
-- uses: drop_missing_required
SELECT DISTINCT ON (unique_key) * FROM drop_missing_required ORDER BY source_file, source_pos
