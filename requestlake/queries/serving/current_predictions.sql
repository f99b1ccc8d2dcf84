-- The stored predictions of the model that sorts last.
SELECT * FROM past_predictions QUALIFY rank() OVER (ORDER BY model_file DESC) = 1
