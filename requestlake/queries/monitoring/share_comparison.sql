-- uses: periods
SELECT complaint_type_norm AS complaint_type, count(*) FILTER (NOT recent) AS baseline_n,
       count(*) FILTER (recent) AS recent_n,
       floor(1e5 * baseline_n / greatest(sum(baseline_n) OVER (), 1) + 0.5) / 1000
           AS baseline_share,
       floor(1e5 * recent_n / greatest(sum(recent_n) OVER (), 1) + 0.5) / 1000 AS recent_share
FROM periods
GROUP BY complaint_type_norm
