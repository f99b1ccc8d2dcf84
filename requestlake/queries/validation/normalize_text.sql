-- The normalized text fields of every raw record.
SELECT source_file, source_pos, normalized(complaint_type) AS complaint_type_norm,
       normalized(descriptor) AS descriptor_norm, normalized(borough) AS borough_norm,
       normalized(city) AS city_norm, normalized(status) AS status_norm
FROM raw_requests
