-- One row per clean request and flag.
-- uses: clean_requests
SELECT * FROM clean_requests
UNPIVOT (raised FOR flag_name IN (
    flag_sentinel_borough, flag_missing_descriptor, flag_future_created,
    flag_closed_before_created, flag_missing_coords, flag_out_of_bounds_coords
))
