-- The request fields of the portal rows of the trailing year.
-- uses: dated_portal
SELECT row_id, file_month, unique_key, created_date, closed_date, agency, complaint_type,
       descriptor, borough, incident_zip, city, status, latitude, longitude
FROM dated_portal
WHERE created >= '2024-08-12' AND created < '2025-08-12'
