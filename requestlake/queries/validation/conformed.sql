-- A template: the records of {0} whose date parses, typed, normalized and flagged as of {1}.
SELECT * EXCLUDE (file_month, source_file, source_pos),
       borough_norm IN ('UNSPECIFIED', 'N/A', 'NA', 'NONE', '') AS flag_sentinel_borough,
       descriptor_norm IN ('UNSPECIFIED', 'N/A', 'NA', 'NONE', '') AS flag_missing_descriptor,
       created_date > TIMESTAMP {1} AS flag_future_created,
       closed_date IS NOT NULL AND closed_date < created_date AS flag_closed_before_created,
       latitude IS NULL OR longitude IS NULL AS flag_missing_coords,
       NOT flag_missing_coords
           AND (latitude < 40.4 OR latitude > 41.0 OR longitude < -74.3 OR longitude > -73.6)
           AS flag_out_of_bounds_coords,
       file_month, source_file, source_pos
FROM (
    SELECT unique_key, parsed_time(created_date) AS created_date,
           parsed_time(closed_date) AS closed_date, agency, complaint_type, descriptor, borough,
           incident_zip, city, status, parsed_number(latitude) AS latitude,
           parsed_number(longitude) AS longitude, normalized(complaint_type) AS complaint_type_norm,
           normalized(descriptor) AS descriptor_norm, normalized(borough) AS borough_norm,
           normalized(city) AS city_norm, normalized(status) AS status_norm,
           file_month, source_file, source_pos
    FROM {0}
)
WHERE created_date IS NOT NULL
