-- uses: clean_requests
SELECT unique_key, created_date, flag_future_created FROM clean_requests
