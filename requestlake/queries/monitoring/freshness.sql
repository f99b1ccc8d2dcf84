-- uses: freshness_by_agency
SELECT newest_record, age_days FROM freshness_by_agency WHERE scope = 'all'
