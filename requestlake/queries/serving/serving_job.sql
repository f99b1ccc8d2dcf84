-- uses: requests_table, predictions_table
SELECT *, agency = predicted_agency AS prediction_matches
FROM requests_table JOIN predictions_table USING (unique_key)
