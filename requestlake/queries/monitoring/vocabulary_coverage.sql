-- uses: clean_requests, text_ngrams
SELECT file_month, count(DISTINCT unique_key) AS n,
       coalesce(sum(occurrences), 0)::BIGINT AS term_count,
       coalesce(sum(occurrences) FILTER (idf IS NULL), 0)::BIGINT AS unknown_count,
       count(DISTINCT term) FILTER (idf IS NULL) AS distinct_unknown,
       n - count(DISTINCT unique_key) FILTER (idf IS NOT NULL) AS blind_requests
FROM clean_requests
LEFT JOIN text_ngrams USING (unique_key)
LEFT JOIN (SELECT * FROM model_terms WHERE model_file = (SELECT max(model_file) FROM saved_models))
    USING (term)
GROUP BY file_month
