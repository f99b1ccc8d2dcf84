-- uses: replayed_counts
SELECT day AS run_day, sum(later)::BIGINT AS recent_n, sum(earlier)::BIGINT AS baseline_n,
       day - 29 - day_one AS baseline_days,
       (recent_n / 30) / (baseline_n / baseline_days) - 1 AS change_fraction,
       4 * abs(recent_n * baseline_days - 30 * baseline_n) >= 30 * baseline_n AS alert
FROM replayed_counts
GROUP BY day, day_one
