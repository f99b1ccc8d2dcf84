-- One row per clean request and monitored flag.
-- uses: periods
SELECT * FROM periods
UNPIVOT (raised FOR flag_name IN (
    flag_sentinel_borough, flag_missing_descriptor, flag_missing_coords, flag_closed_before_created
))
