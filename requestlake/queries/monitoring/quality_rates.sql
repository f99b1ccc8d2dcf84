-- uses: monitored_flags
SELECT flag_name,
       floor(
           1e5 * count(*) FILTER (raised AND recent) / greatest(count(*) FILTER (recent), 1) + 0.5
       ) / 1000 AS recent_pct,
       floor(
           1e5 * count(*) FILTER (raised AND NOT recent) / greatest(count(*) FILTER (NOT recent), 1)
           + 0.5
       ) / 1000 AS baseline_pct
FROM unnest([
    'flag_sentinel_borough', 'flag_missing_descriptor', 'flag_missing_coords',
    'flag_closed_before_created'
]) flags(flag_name)
LEFT JOIN monitored_flags USING (flag_name)
GROUP BY flag_name
