-- uses: dated_portal
SELECT model_file, file_month AS created_month, count(*) AS n,
       count(*) FILTER (agency = predicted_agency) AS n_matching, 100 * n_matching / n AS pct_match
FROM dated_portal JOIN past_predictions USING (unique_key)
GROUP BY model_file, file_month
