-- Raw records with a key and a creation date.
SELECT file_month, source_file, source_pos, * EXCLUDE (file_month, source_file, source_pos)
FROM raw_requests
WHERE unique_key IS NOT NULL AND created_date IS NOT NULL
