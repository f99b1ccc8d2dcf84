-- Each agency's requests, checked against every day.
-- uses: clean_requests
WITH counted AS (
    SELECT agency, created_date::DATE AS opened_on, closed_date::DATE AS closed_on, count(*) AS n
    FROM clean_requests
    WHERE NOT flag_closed_before_created AND agency <> ''
    GROUP BY ALL
)
SELECT agency, backlog_day, sum(if(opened_on = backlog_day, n, 0))::BIGINT AS opened,
       sum(if(closed_on = backlog_day, n, 0))::BIGINT AS closed,
       sum(if(opened_on <= backlog_day AND coalesce(closed_on > backlog_day, true), n, 0))::BIGINT
           AS backlog
FROM (
    SELECT *, unnest((
        SELECT generate_series(min(opened_on), max(opened_on), INTERVAL 1 DAY) FROM counted
    ))::DATE AS backlog_day
    FROM counted
)
GROUP BY ALL
