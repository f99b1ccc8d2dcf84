-- uses: clean_requests
SELECT unique_key, file_month, agency, complaint_type_norm, descriptor_norm FROM clean_requests
