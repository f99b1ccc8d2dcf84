-- uses: file_quality_stats
SELECT coalesce(sum(COLUMNS(* EXCLUDE (source_file, pct_null_closed_date))), 0)::BIGINT
FROM file_quality_stats
