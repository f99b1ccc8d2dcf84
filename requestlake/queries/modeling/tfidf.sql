-- Unit-length weights of each distinct text.
-- uses: tfidf_features, training_set
SELECT text AS complaint_text, term, min(weight) AS weight
FROM tfidf_features JOIN training_set USING (unique_key)
GROUP BY ALL
