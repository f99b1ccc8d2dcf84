-- The words and word pairs of each request.
-- uses: text_feature
WITH split AS (
    SELECT unique_key, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS words
    FROM text_feature
)
SELECT unique_key, term, n_words, count(*) AS occurrences
FROM (
    SELECT unique_key, unnest(words) AS term, 1 AS n_words FROM split
    UNION ALL
    SELECT unique_key, unnest(words[:-2]) || ' ' || unnest(words[2:]), 2 FROM split
)
WHERE term IS NOT NULL
GROUP BY ALL
