-- uses: clean_requests, incremental_validation
SELECT file_month, count(*) AS n_rows, count(DISTINCT unique_key) AS distinct_keys,
       count(DISTINCT source_file) AS source_files,
       count(*) FILTER (greatest(*COLUMNS('^flag_'))) AS flagged_rows,
       min(created_date) AS first_created, max(created_date) AS last_created
FROM (FROM clean_requests UNION ALL FROM incremental_validation)
GROUP BY file_month
