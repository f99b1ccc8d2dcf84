-- uses: training_set
SELECT file_month, split, count(*) AS n FROM training_set GROUP BY ALL
