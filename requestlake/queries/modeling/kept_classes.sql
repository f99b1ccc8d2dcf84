-- Each agency's rows in both splits.
-- uses: training_set
SELECT agency, count(*) FILTER (split = 'train') AS train_rows,
       count(*) FILTER (split = 'test') AS test_rows, train_rows >= 1000 AS kept, label,
       100 * train_rows / nullif(sum(train_rows) OVER (), 0) AS train_share_pct
FROM training_set
GROUP BY agency, label
