-- uses: predictions_table
SELECT model_file, predicted_agency, count(*) AS n FROM predictions_table GROUP BY ALL
