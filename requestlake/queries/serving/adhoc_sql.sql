-- Requests that have been open for more than 30 days, by real and predicted agency.
-- uses: requests_enriched
SELECT agency, predicted_agency, count(*) AS n, min(created_date) AS oldest
FROM requests_enriched
WHERE closed_date IS NULL AND created_date < '2025-06-23'
GROUP BY ALL
