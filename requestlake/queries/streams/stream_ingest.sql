-- uses: dated_portal
SELECT row_id, file_month, unique_key, created_date, closed_date, agency, complaint_type,
       descriptor, borough, incident_zip, city, status, latitude, longitude
FROM dated_portal
