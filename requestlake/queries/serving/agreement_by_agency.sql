-- uses: requests_enriched
SELECT agency, n, floor(hits * 10000 / n + 0.5) / 100 AS pct_match
FROM (
    SELECT agency, count(unique_key) AS n, count(*) FILTER (agency = predicted_agency) AS hits
    FROM requests_enriched
    GROUP BY ALL
)
QUALIFY row_number() OVER (ORDER BY n DESC, agency NULLS LAST) <= 10
