-- The request fields of the landed objects, as text.
-- uses: landed_objects
SELECT file_month, source_file, source_pos, o->>'unique_key' AS unique_key,
       o->>'created_date' AS created_date, o->>'closed_date' AS closed_date,
       o->>'agency' AS agency, o->>'complaint_type' AS complaint_type,
       o->>'descriptor' AS descriptor, o->>'borough' AS borough,
       o->>'incident_zip' AS incident_zip, o->>'city' AS city, o->>'status' AS status,
       o->>'latitude' AS latitude, o->>'longitude' AS longitude
FROM landed_objects
