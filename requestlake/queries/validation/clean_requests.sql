-- The clean requests of the raw layer.
-- uses: dedup_keep_first
SELECT * FROM conformed(dedup_keep_first, '2025-07-20 09:00:00')
