-- Every day from the first creation to the last.
-- uses: clean_requests
SELECT min(created_date)::DATE AS day_one,
       unnest(generate_series(day_one, max(created_date)::DATE, INTERVAL 1 DAY))::DATE AS day
FROM clean_requests
