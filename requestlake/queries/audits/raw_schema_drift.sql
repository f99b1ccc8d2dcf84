-- Every object of a month, checked for every name that is expected or that the month uses.
-- uses: landed_objects
WITH names AS (
    SELECT file_month, field_name, bool_or(expected) AS expected
    FROM (
        SELECT file_month, unnest(json_keys(o)) AS field_name, false AS expected FROM landed_objects
        UNION ALL
        SELECT file_month, unnest([
            'unique_key', 'created_date', 'closed_date', 'agency', 'complaint_type', 'descriptor',
            'borough', 'incident_zip', 'city', 'status', 'latitude', 'longitude'
        ]), true FROM landed_objects
    )
    GROUP BY ALL
)
SELECT file_month, field_name, expected, count(*) AS records, count(*) - count(kind) AS absent,
       count(*) FILTER (kind = 'NULL') AS explicit_nulls,
       count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
       count(DISTINCT source_file) - count(DISTINCT source_file) FILTER (kind IS NOT NULL)
           AS files_without
FROM (
    SELECT *, json_type(o, '$."' || field_name || '"') AS kind
    FROM landed_objects JOIN names USING (file_month)
)
GROUP BY ALL
