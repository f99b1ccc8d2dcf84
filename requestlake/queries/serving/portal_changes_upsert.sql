-- The served requests after the portal's latest rows are merged in.
-- uses: clean_requests, dated_portal
WITH served AS (
    SELECT unique_key, created_date, closed_date, agency, status_norm FROM clean_requests
),
offered AS (
    SELECT DISTINCT ON (unique_key) unique_key, created AS created_date,
           parsed_time(closed_date) AS closed_date, agency, normalized(status) AS status_norm
    FROM dated_portal
    WHERE unique_key IS NOT NULL
    ORDER BY updated_at DESC, row_id DESC
),
changed AS (SELECT * FROM (SELECT * FROM offered EXCEPT SELECT * FROM served))
SELECT * FROM (
    SELECT *, if(unique_key IN (SELECT unique_key FROM served), 'updated', 'inserted') AS action
    FROM changed
    UNION ALL
    SELECT *, 'unchanged' FROM served ANTI JOIN changed USING (unique_key)
)
