-- The terms of a stored model, each with one weight per train label.
-- uses: vocabulary, training_set
SELECT term, idf, (SELECT count(DISTINCT label) FROM training_set WHERE split = 'train') AS classes
FROM vocabulary
