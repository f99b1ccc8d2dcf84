-- uses: calendar_days, request_flags
SELECT *, 100 * flagged / nullif(n, 0) AS daily_pct,
       100 * sum(flagged) OVER lately / nullif(sum(n) OVER lately, 0) AS trailing_pct
FROM (
    SELECT day AS created_day, flag_name, count(raised) AS n, count(*) FILTER (raised) AS flagged
    FROM (
        SELECT day, unnest((SELECT list(DISTINCT flag_name) FROM request_flags)) AS flag_name
        FROM calendar_days
    )
    LEFT JOIN (SELECT created_date::DATE AS day, flag_name, raised FROM request_flags)
        USING (day, flag_name)
    GROUP BY ALL
)
WINDOW lately AS (PARTITION BY flag_name ORDER BY created_day ROWS 29 PRECEDING)
