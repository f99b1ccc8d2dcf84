-- Requests, predictions and matches per borough.
-- uses: requests_enriched, current_predictions
SELECT borough_norm, count(*) AS n, count(model_file) AS n_predicted,
       count(*) FILTER (agency = predicted_agency) AS n_matching,
       100 * count(*) / (SELECT count(*) FROM requests_enriched) AS pct_of_requests,
       (SELECT count(*) FROM current_predictions) AS predictions_total
FROM requests_enriched
GROUP BY borough_norm
