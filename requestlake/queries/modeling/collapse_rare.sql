-- uses: training_set
SELECT split, label, count(*) AS n, count(DISTINCT agency) AS agencies
FROM training_set
GROUP BY ALL
