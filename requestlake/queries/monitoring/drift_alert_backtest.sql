-- uses: replayed_counts
WITH shares AS (
    SELECT day, complaint_type_norm AS complaint_type,
           floor(1e5 * earlier / sum(earlier) OVER (PARTITION BY day) + 0.5) / 1000
               AS baseline_share,
           floor(1e5 * later / sum(later) OVER (PARTITION BY day) + 0.5) / 1000 AS recent_share
    FROM replayed_counts
    QUALIFY sum(later) OVER (PARTITION BY day) > 0
),
alerts AS (
    SELECT *, lag(day) OVER (PARTITION BY complaint_type ORDER BY day) IS DISTINCT FROM day - 1
                  AS opens
    FROM drifting(shares)
)
SELECT complaint_type, first_day, max(day) AS last_day, count(*) AS alert_days,
       first(change_points ORDER BY abs(change_points) DESC, day) AS peak_change_points
FROM (
    SELECT *, max(day) FILTER (opens) OVER (PARTITION BY complaint_type ORDER BY day) AS first_day
    FROM alerts
)
GROUP BY ALL
