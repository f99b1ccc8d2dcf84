-- uses: clean_requests
SELECT unique_key, borough, flag_sentinel_borough FROM clean_requests
