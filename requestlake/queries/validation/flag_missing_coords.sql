-- uses: clean_requests
SELECT unique_key, latitude, longitude, flag_missing_coords FROM clean_requests
