-- The copies of each repeated key, listed in order and compared.
-- uses: drop_missing_required
SELECT unique_key, len(copy) AS copies, len(list_distinct(file)) AS files, file[1] AS first_file,
       file[-1] AS last_file, len(list_distinct(copy)) AS versions,
       coalesce(array_to_string(list_sort(list_filter(
           json_keys(copy[1]), lambda name: (copy[1]->>name) IS DISTINCT FROM (copy[-1]->>name)
       )), ','), '') AS changed_fields,
       NOT dated[1] AND list_bool_or(dated) AS valid_copy_lost
FROM (
    SELECT unique_key, list(source_file ORDER BY source_file, source_pos) AS file,
           list(parsed_time(created_date) IS NOT NULL ORDER BY source_file, source_pos) AS dated,
           list(to_json(struct_pack(
               created_date, closed_date, agency, complaint_type, descriptor, borough,
               incident_zip, city, status, latitude, longitude
           )) ORDER BY source_file, source_pos) AS copy
    FROM drop_missing_required
    GROUP BY unique_key
    HAVING count(*) > 1
)
