-- Clean requests, each marked as recent or not.
-- uses: clean_requests
SELECT *, max(created_date) OVER () - INTERVAL 30 DAY AS cutoff, created_date >= cutoff AS recent
FROM clean_requests
