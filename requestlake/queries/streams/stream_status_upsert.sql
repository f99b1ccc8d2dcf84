-- Each key's most recently updated portal row.
SELECT unique_key, row_id, updated_at, agency, normalized(status) AS status_norm,
       parsed_time(closed_date) AS closed_date, count(*) OVER (PARTITION BY unique_key) AS versions
FROM portal_requests
WHERE unique_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY updated_at DESC, row_id DESC) = 1
