-- uses: requests_table, current_predictions
SELECT *, agency = predicted_agency AS prediction_matches
FROM requests_table LEFT JOIN current_predictions USING (unique_key)
