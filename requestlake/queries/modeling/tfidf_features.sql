-- Unit-length weights of each train and test request.
-- uses: training_set, text_ngrams, vocabulary
SELECT unique_key, term, split,
       occurrences * idf / sqrt(sum(pow(occurrences * idf, 2)) OVER (PARTITION BY unique_key))
           AS weight
FROM training_set JOIN text_ngrams USING (unique_key) JOIN vocabulary USING (term)
