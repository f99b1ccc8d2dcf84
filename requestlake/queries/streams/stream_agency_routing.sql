-- The latest saved model's best class for every portal row.
WITH model AS (SELECT * FROM saved_models ORDER BY model_file DESC LIMIT 1),
split AS (
    SELECT row_id, regexp_extract_all(
        lower(normalized(complaint_type) || ' ' || normalized(descriptor)), '[\p{L}\p{N}_]{2,}'
    ) AS words
    FROM portal_requests
),
known AS (
    SELECT row_id, term, weights, count(*) * idf AS value
    FROM (
        SELECT row_id, unnest(words) AS term FROM split
        UNION ALL
        SELECT row_id, unnest(words[:-2]) || ' ' || unnest(words[2:]) FROM split
    )
    JOIN model_terms USING (term)
    SEMI JOIN model USING (model_file)
    GROUP BY row_id, term, weights, idf
),
scores AS (
    SELECT row_id, place, coalesce((SELECT intercepts FROM model)[place], 0)
           + coalesce(sum(value * weights[place] ORDER BY term)
                      / sqrt(sum(value * value ORDER BY term)), 0)
           AS score
    FROM (
        SELECT row_id, generate_subscripts((SELECT class_labels FROM model), 1) AS place FROM split
    )
    LEFT JOIN known USING (row_id)
    GROUP BY row_id, place
)
SELECT * EXCLUDE (agency), agency = predicted_agency AS prediction_matches
FROM (
    SELECT DISTINCT ON (row_id) row_id, unique_key, agency,
           (SELECT class_labels FROM model)[place] AS predicted_agency,
           (SELECT model_file FROM model) AS model_file
    FROM portal_requests JOIN scores USING (row_id)
    ORDER BY score DESC, place
)
