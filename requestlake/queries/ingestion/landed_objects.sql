-- The objects of the readable monthly files.
-- uses: landed_arrays
SELECT file_month, file_name AS source_file,
       unnest(range(len(objects))) AS source_pos, unnest(objects) AS o
FROM landed_arrays
