-- Runs of reports with gaps of at most two hours.
-- uses: dated_portal
WITH reports AS (
    SELECT unique_key, incident_zip, normalized(complaint_type) AS complaint_type_norm, created,
           created - lag(created)
               OVER (PARTITION BY incident_zip, complaint_type_norm ORDER BY created)
               > INTERVAL 2 HOUR AS opens
    FROM dated_portal
    WHERE unique_key IS NOT NULL AND complaint_type_norm <> ''
      AND regexp_full_match(incident_zip, '[0-9]{5}')
)
SELECT incident_zip, complaint_type_norm, min(created) AS first_created,
       max(created) AS last_created, count(DISTINCT unique_key) AS reports
FROM (
    SELECT *, count(*) FILTER (opens)
                  OVER (PARTITION BY incident_zip, complaint_type_norm ORDER BY created) AS incident
    FROM reports
)
GROUP BY incident_zip, complaint_type_norm, incident
HAVING count(DISTINCT unique_key) >= 2
