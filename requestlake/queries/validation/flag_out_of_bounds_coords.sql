-- uses: clean_requests
SELECT unique_key, latitude, longitude, flag_out_of_bounds_coords FROM clean_requests
