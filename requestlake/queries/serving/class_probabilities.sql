-- The score and probability of every class of every saved model, for every request.
-- uses: clean_requests, model_values
SELECT *, exp(score) / sum(exp(score)) OVER (PARTITION BY unique_key, model_file) AS probability
FROM (
    SELECT unique_key, model_file, place, label,
           coalesce(intercept, 0) + coalesce(sum(value * weights[place] ORDER BY term), 0) AS score
    FROM (
        SELECT unique_key, model.model_file, generate_subscripts(model.class_labels, 1) AS place,
               unnest(model.class_labels) AS label, unnest(model.intercepts) AS intercept
        FROM (
            SELECT unique_key, unnest((SELECT list(saved_models) FROM saved_models)) AS model
            FROM clean_requests
        )
    )
    LEFT JOIN model_values USING (unique_key, model_file)
    WHERE place IS NOT NULL
    GROUP BY unique_key, model_file, place, label, intercept
)
