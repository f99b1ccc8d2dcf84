-- uses: landed_arrays
SELECT file_name, strlen(body) AS body_bytes,
       CASE WHEN file_month IS NULL THEN 'ignored'
            WHEN objects IS NULL THEN 'unreadable'
            WHEN len(objects) = 0 THEN 'empty'
            ELSE 'ok' END AS file_state,
       file_month, len(objects) AS records,
       len(list_filter(objects, lambda o: (o->>'unique_key') IS NULL)) AS missing_key,
       len(list_filter(objects, lambda o: (o->>'created_date') IS NULL)) AS missing_created
FROM landed_arrays
