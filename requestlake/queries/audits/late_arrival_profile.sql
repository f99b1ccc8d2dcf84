-- Publication delays by month and agency.
-- uses: dated_portal
SELECT file_month AS created_month, agency, count(*) AS n, count(*) FILTER (delay > 24) AS late_n,
       count(*) FILTER (published_at >= date_trunc('month', created) + INTERVAL '1 month 1 day')
           AS missed_n,
       avg(delay) AS mean_delay_hours, max(delay) AS max_delay_hours
FROM (SELECT *, (epoch_us(published_at) - epoch_us(created)) / 3600e6 AS delay FROM dated_portal)
GROUP BY ALL
