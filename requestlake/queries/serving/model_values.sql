-- The scaled value of each request's terms under each saved model.
-- uses: text_ngrams
SELECT unique_key, model_file, term, weights,
       occurrences * idf
           / sqrt(sum(pow(occurrences * idf, 2)) OVER (PARTITION BY unique_key, model_file))
           AS value
FROM text_ngrams JOIN model_terms USING (term)
