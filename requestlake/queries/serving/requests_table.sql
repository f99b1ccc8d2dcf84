-- uses: clean_requests
SELECT * EXCLUDE (file_month, source_file, source_pos) FROM clean_requests
