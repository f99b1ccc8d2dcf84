-- The clean requests that the landed files add to those of the raw layer.
-- uses: dedup_across_files
SELECT * FROM conformed(dedup_across_files, '2025-08-12 19:00:00')
