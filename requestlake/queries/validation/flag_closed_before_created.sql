-- uses: clean_requests
SELECT unique_key, created_date, closed_date, flag_closed_before_created FROM clean_requests
