-- Each type's recent and baseline requests as of each day on which the checks could have run.
-- uses: calendar_days, clean_requests
SELECT day, day_one, complaint_type_norm,
       coalesce(sum(n) FILTER (created_day > day - 30), 0) AS later,
       coalesce(sum(n) FILTER (created_day <= day - 30), 0) AS earlier
FROM calendar_days
JOIN (
    SELECT created_date::DATE AS created_day, complaint_type_norm, count(*) AS n
    FROM clean_requests
    GROUP BY ALL
) ON created_day <= day
WHERE day >= day_one + 30
GROUP BY ALL
