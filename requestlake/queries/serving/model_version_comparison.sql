-- How predictions change from each saved model to the next.
-- uses: model_predictions, clean_requests
SELECT old_model, new_model, a.predicted_agency AS old_prediction,
       b.predicted_agency AS new_prediction, count(*) AS n,
       count(*) FILTER (agency = a.predicted_agency) AS old_matches,
       count(*) FILTER (agency = b.predicted_agency) AS new_matches
FROM (
    SELECT model_file AS old_model, lead(model_file) OVER (ORDER BY model_file) AS new_model
    FROM saved_models
)
JOIN model_predictions a ON a.model_file = old_model
JOIN model_predictions b ON b.model_file = new_model AND b.unique_key = a.unique_key
JOIN clean_requests r ON r.unique_key = a.unique_key
GROUP BY ALL
