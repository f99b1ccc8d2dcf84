-- The two daily rates and their relative difference.
-- uses: recent_cutoff, clean_requests
SELECT cutoff, round_even(recent_n / 30, 0)::BIGINT AS recent_daily_rate,
       round_even(baseline_n / midnights, 0)::BIGINT AS baseline_daily_rate,
       if(usual = 0, 0, sign(more) * floor(abs(more) * 10000 / usual + 0.5) / 10000 + 0.0)
           AS change_fraction,
       usual > 0 AND 4 * abs(more) >= usual AS alert
FROM (
    SELECT *, 30 * baseline_n AS usual, recent_n * midnights - 30 * baseline_n AS more
    FROM (
        SELECT *, greatest(cutoff::DATE - (SELECT min(created_date)::DATE FROM clean_requests), 1)
                      AS midnights
        FROM recent_cutoff
    )
)
