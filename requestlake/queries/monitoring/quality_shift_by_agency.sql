-- uses: monitored_flags
SELECT agency, flag_name, count(*) FILTER (recent) AS recent_n,
       100 * avg(raised::INTEGER) FILTER (recent) AS recent_pct,
       100 * avg(raised::INTEGER) FILTER (NOT recent) AS baseline_pct,
       count(*) FILTER (recent AND raised) - recent_n * avg(raised::INTEGER) FILTER (NOT recent)
           AS excess_flagged
FROM monitored_flags
GROUP BY agency, flag_name
HAVING count(DISTINCT recent) = 2
