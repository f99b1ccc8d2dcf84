-- Each label's true, predicted and right rows, by model and month and with a null month overall.
-- uses: labelled_predictions
SELECT model_file, file_month, label, count(*) FILTER (truth = label) AS support,
       count(*) FILTER (predicted = label) AS called, count(*) FILTER (truth = predicted) AS hits,
       2 * hits / (support + called) AS f1
FROM (SELECT *, unnest(list_distinct([truth, predicted])) AS label FROM labelled_predictions)
GROUP BY model_file, label, ROLLUP (file_month)
