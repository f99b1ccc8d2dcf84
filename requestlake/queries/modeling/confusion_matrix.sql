-- Pairs of real and predicted agency, with their most frequent type.
-- uses: requests_enriched
SELECT agency, predicted_agency, sum(of_type)::BIGINT AS n,
       100 * n / sum(n) OVER (PARTITION BY agency) AS pct_of_agency,
       first(complaint_type_norm ORDER BY of_type DESC, complaint_type_norm) AS top_complaint_type,
       max(of_type) AS top_type_n
FROM (
    SELECT agency, predicted_agency, complaint_type_norm, count(*) AS of_type
    FROM requests_enriched
    WHERE agency <> '' AND predicted_agency IS NOT NULL
    GROUP BY ALL
)
GROUP BY agency, predicted_agency
