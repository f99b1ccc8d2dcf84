-- Confident predictions of another agency, with the term that decides them.
-- uses: model_predictions, class_probabilities, model_values, clean_requests
SELECT unique_key, agency, predicted_agency, confidence, own.probability AS agency_probability,
       first(term ORDER BY
           value * (coalesce(weights[best.place], 0) - coalesce(weights[own.place], 0)) DESC, term
       ) AS deciding_term
FROM clean_requests
JOIN model_predictions best USING (unique_key)
JOIN class_probabilities own USING (unique_key, model_file)
LEFT JOIN model_values USING (unique_key, model_file)
WHERE is_latest AND own.label = agency AND agency <> predicted_agency AND confidence >= 0.9
GROUP BY ALL
