-- uses: file_quality_stats, quality_totals
SELECT * FROM (
    SELECT 'file' AS scope, * FROM file_quality_stats
    UNION ALL BY NAME
    SELECT 'total' AS scope, '' AS source_file, * FROM quality_totals
)
