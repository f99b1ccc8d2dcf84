-- Stored predictions beside their true label.
-- uses: clean_requests
SELECT model_file, file_month, predicted_agency AS predicted,
       if((model_file, agency) IN (SELECT model_file, predicted_agency FROM past_predictions),
          agency, 'OTHER') AS truth
FROM clean_requests JOIN past_predictions USING (unique_key)
WHERE agency <> ''
