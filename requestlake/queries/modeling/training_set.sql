-- Usable requests with their split and label.
-- uses: training_rows
SELECT *,
       if(count(*) FILTER (split = 'train') OVER (PARTITION BY agency) >= 1000, agency, 'OTHER')
           AS label
FROM (
    SELECT unique_key, file_month, agency, text,
           if(dense_rank() OVER (ORDER BY file_month DESC) <= 2, 'test', 'train') AS split
    FROM training_rows
)
