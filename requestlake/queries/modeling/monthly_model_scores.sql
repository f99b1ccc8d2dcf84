-- uses: rounded_scores
SELECT * FROM rounded_scores WHERE file_month IS NOT NULL
