-- Accuracy and macro F1 to four decimals.
-- uses: label_tallies
SELECT model_file, file_month, sum(support)::BIGINT AS n,
       floor(sum(hits) * 10000 / n + 0.5) / 10000 AS accuracy,
       floor(avg(f1) * 10000 + 0.5 + 1e-9) / 10000 AS macro_f1
FROM label_tallies
GROUP BY model_file, file_month
