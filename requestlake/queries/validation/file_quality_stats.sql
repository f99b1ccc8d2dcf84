-- Each file's records, counted by their fate.
-- uses: rejected_records, clean_requests
SELECT source_file, count(*) AS rows_in,
       count(*) FILTER (missing_unique_key) AS dropped_missing_unique_key,
       count(*) FILTER (missing_created_date) AS dropped_missing_created_date,
       count(*) FILTER (duplicate_unique_key) AS dropped_duplicate_unique_key,
       count(*) FILTER (unparseable_created_date) AS dropped_unparseable_created_date,
       count(c.unique_key) AS rows_out,
       count(*) FILTER (flag_sentinel_borough) AS flag_sentinel_borough,
       count(*) FILTER (flag_missing_descriptor) AS flag_missing_descriptor,
       count(*) FILTER (flag_future_created) AS flag_future_created,
       count(*) FILTER (flag_closed_before_created) AS flag_closed_before_created,
       count(*) FILTER (flag_missing_coords) AS flag_missing_coords,
       count(*) FILTER (flag_out_of_bounds_coords) AS flag_out_of_bounds_coords,
       floor((rows_out - count(c.closed_date)) * 10000 / nullif(rows_out, 0) + 0.5) / 100
           AS pct_null_closed_date
FROM raw_requests
LEFT JOIN rejected_records USING (source_file, source_pos)
LEFT JOIN clean_requests c USING (source_file, source_pos)
GROUP BY source_file
