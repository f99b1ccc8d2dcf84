-- uses: periods
SELECT min(cutoff) AS cutoff, count(*) FILTER (NOT recent) AS baseline_n,
       count(*) FILTER (recent) AS recent_n
FROM periods
