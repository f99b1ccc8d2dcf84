-- Texts that go to several agencies.
-- uses: training_rows
SELECT text, requests, len(ranked) AS agencies, ranked[1] AS top_agency, ranked[2] AS second_agency,
       requests - most AS unavoidable_errors, entropy_bits
FROM (
    SELECT text, list(agency ORDER BY n DESC, agency) AS ranked, max(n) AS most
    FROM (SELECT text, agency, count(*) AS n FROM training_rows GROUP BY ALL)
    GROUP BY text
)
JOIN (
    SELECT text, count(*) AS requests, entropy(agency) AS entropy_bits
    FROM training_rows
    GROUP BY text
) USING (text)
WHERE len(ranked) > 1
