-- uses: periods
SELECT complaint_type_norm AS complaint_type, if(recent, 'recent', 'baseline') AS period,
       count(*) AS n, 100 * n / sum(n) OVER (PARTITION BY recent) AS share_pct
FROM periods
GROUP BY complaint_type_norm, recent
