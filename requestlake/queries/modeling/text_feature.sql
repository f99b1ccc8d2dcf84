-- uses: clean_requests
SELECT unique_key, trim(complaint_type_norm || ' ' || descriptor_norm) AS text FROM clean_requests
