-- Durations of each agency and type, listed in order and picked by rank.
-- uses: clean_requests
SELECT agency, complaint_type_norm, n, n_open, n_timed, list_avg(ordered) AS mean_hours,
       ordered[(n_timed + 1) // 2] AS median_hours, ordered[(9 * n_timed + 9) // 10] AS p90_hours
FROM (
    SELECT agency, complaint_type_norm, count(*) AS n, count(*) - count(closed_date) AS n_open,
           count(*) FILTER (hours >= 0) AS n_timed,
           list(hours ORDER BY hours) FILTER (hours >= 0) AS ordered
    FROM (
        SELECT *, (epoch_us(closed_date) - epoch_us(created_date)) / 3600e6 AS hours
        FROM clean_requests
    )
    GROUP BY ALL
)
