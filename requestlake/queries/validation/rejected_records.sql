-- Every dropped record, with its reasons and the record that claimed its key.
-- uses: dedup_keep_first
SELECT r.source_file, r.source_pos, r.unique_key, r.created_date,
       r.unique_key IS NULL AS missing_unique_key, r.created_date IS NULL AS missing_created_date,
       coalesce(c.source_file <> r.source_file OR c.source_pos <> r.source_pos, false)
           AS duplicate_unique_key,
       c.unique_key IS NOT NULL AND NOT duplicate_unique_key AND parsed_time(r.created_date) IS NULL
           AS unparseable_created_date,
       if(duplicate_unique_key, c.source_file, NULL) AS claimed_file,
       if(duplicate_unique_key, c.source_pos, NULL) AS claimed_pos
FROM raw_requests r
LEFT JOIN dedup_keep_first c ON c.unique_key = if(r.created_date IS NULL, NULL, r.unique_key)
WHERE missing_unique_key OR missing_created_date OR duplicate_unique_key OR unparseable_created_date
