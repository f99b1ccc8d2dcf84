-- uses: model_predictions
SELECT unique_key, predicted_agency, confidence FROM model_predictions WHERE is_latest
