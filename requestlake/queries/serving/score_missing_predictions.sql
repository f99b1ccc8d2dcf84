-- Stored predictions where there are any, and the latest model's elsewhere.
-- uses: predictions_table, current_predictions
SELECT unique_key, coalesce(earlier.predicted_agency, fresh.predicted_agency) AS predicted_agency,
       coalesce(earlier.model_file, fresh.model_file) AS model_file,
       if(earlier.model_file IS NULL, 'inserted', 'kept') AS action
FROM predictions_table fresh LEFT JOIN current_predictions earlier USING (unique_key)
