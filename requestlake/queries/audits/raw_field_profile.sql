-- Nulls, placeholders, distinct values and the greatest length of each field, by month.
SELECT file_month, field_name, count(*) AS records, count(*) - count(sent) AS null_values,
       count(sent) FILTER (normalized(sent) IN ('UNSPECIFIED', 'N/A', 'NA', 'NONE', ''))
           AS sentinel_values,
       count(DISTINCT sent) AS distinct_values, max(length(sent)) AS max_length
FROM raw_requests
UNPIVOT INCLUDE NULLS (sent FOR field_name IN (
    unique_key, created_date, closed_date, agency, complaint_type, descriptor, borough,
    incident_zip, city, status, latitude, longitude
))
GROUP BY ALL
