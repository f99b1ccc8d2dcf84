-- uses: requests_enriched
SELECT grouping(created_month, borough_norm, agency)::INTEGER AS rolled_up,
       created_month, borough_norm, agency, count(*) AS n, count(closed_date) AS n_closed,
       count(*) FILTER (
           flag_sentinel_borough OR flag_missing_descriptor OR flag_future_created
           OR flag_closed_before_created OR flag_missing_coords OR flag_out_of_bounds_coords
       ) AS n_flagged,
       count(*) FILTER (prediction_matches) AS n_matching
FROM (SELECT *, left(created_date::VARCHAR, 7) AS created_month FROM requests_enriched)
GROUP BY CUBE (created_month, borough_norm, agency)
HAVING count(*) > 0
