-- uses: periods
WITH shares AS (
    SELECT borough_norm, complaint_type_norm, count(*) FILTER (NOT recent) AS earlier,
           count(*) FILTER (recent) AS later,
           floor(1e5 * earlier / sum(earlier) OVER here + 0.5) / 1000 AS baseline_share,
           floor(1e5 * later / sum(later) OVER here + 0.5) / 1000 AS recent_share
    FROM periods
    WHERE NOT flag_sentinel_borough
    GROUP BY borough_norm, complaint_type_norm
    WINDOW here AS (PARTITION BY borough_norm)
    QUALIFY sum(earlier) OVER here > 0 AND sum(later) OVER here > 0
)
SELECT borough_norm, complaint_type_norm AS complaint_type, baseline_share AS baseline_share_pct,
       recent_share AS recent_share_pct, change_points
FROM drifting(shares)
