-- Each saved model's prediction for each request.
-- uses: class_probabilities
SELECT DISTINCT ON (unique_key, model_file)
       unique_key, label AS predicted_agency, model_file, probability AS confidence, place,
       model_file = (SELECT max(model_file) FROM saved_models) AS is_latest
FROM class_probabilities
ORDER BY score DESC, place
