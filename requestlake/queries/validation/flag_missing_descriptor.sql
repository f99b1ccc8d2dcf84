-- uses: clean_requests
SELECT unique_key, descriptor, flag_missing_descriptor FROM clean_requests
