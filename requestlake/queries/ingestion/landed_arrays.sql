-- Every landed file, with its month if it is a monthly file and its objects if it is readable.
SELECT file_name, body,
       if(file_name GLOB '311_2*.json', split_part(file_name, '_', 2), NULL) AS file_month,
       CASE WHEN file_month IS NOT NULL AND json_type(parsed) = 'ARRAY'
             AND len(list_filter(json_type(parsed, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
            THEN json_extract(parsed, '$[*]') END AS objects
FROM (SELECT *, if(json_valid(body), body, 'null')::JSON AS parsed FROM landed_files)
