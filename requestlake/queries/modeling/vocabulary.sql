-- Terms of at least five train rows.
-- uses: training_set, text_ngrams
SELECT term, count(*) AS doc_count,
       ln((1 + (SELECT count(*) FROM training_set WHERE split = 'train')) / (1 + count(*))) + 1
           AS idf
FROM training_set JOIN text_ngrams USING (unique_key)
WHERE split = 'train'
GROUP BY term
HAVING count(*) >= 5
