-- uses: model_predictions
SELECT unique_key, predicted_agency, model_file FROM model_predictions WHERE is_latest
