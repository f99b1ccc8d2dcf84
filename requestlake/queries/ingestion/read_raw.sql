-- All raw records, from both folders.
-- uses: read_raw_files
SELECT * FROM (SELECT * FROM read_raw_files UNION ALL BY NAME SELECT * FROM raw_requests)
