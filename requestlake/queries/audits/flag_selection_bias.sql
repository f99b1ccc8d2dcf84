-- Each type's share with and without a flag's requests.
-- uses: request_flags
SELECT complaint_type_norm AS complaint_type, flag_name, count(*) AS n,
       count(*) FILTER (raised) AS flagged,
       100 * n / sum(n) OVER (PARTITION BY flag_name) AS share_all_pct,
       100 * (n - flagged) / nullif(sum(n - flagged) OVER (PARTITION BY flag_name), 0)
           AS share_unflagged_pct
FROM request_flags
GROUP BY complaint_type_norm, flag_name
