-- Scores per class, and their averages.
-- uses: label_tallies
WITH classes AS (
    SELECT *, if(called = 0, 0, hits / called) AS p, if(support = 0, 0, hits / support) AS r
    FROM label_tallies
    WHERE file_month IS NULL
)
SELECT * REPLACE (support::BIGINT AS support) FROM (
    SELECT model_file, 'class' AS row_kind, label, p AS precision, r AS recall, f1, support
    FROM classes
    UNION ALL
    SELECT model_file, 'macro avg', '', avg(p), avg(r), avg(f1), sum(support)
    FROM classes GROUP BY model_file
    UNION ALL
    SELECT model_file, 'weighted avg', '', weighted_avg(p, support), weighted_avg(r, support),
           weighted_avg(f1, support), sum(support)
    FROM classes GROUP BY model_file
    UNION ALL
    SELECT model_file, 'accuracy', '', sum(hits) / sum(support) AS share, share, share, sum(support)
    FROM classes GROUP BY model_file
)
