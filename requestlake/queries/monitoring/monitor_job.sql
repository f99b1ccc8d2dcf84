-- The items of the observability report.
-- uses: volume_check, quality_rates, drift_alerts, freshness
SELECT *, (SELECT cutoff FROM volume_check) AS recent_window_start,
       (SELECT newest_record FROM freshness) AS newest_record,
       (SELECT age_days FROM freshness) AS age_days
FROM (
    SELECT 'volume' AS section, 'daily_rate' AS item, baseline_daily_rate AS baseline_value,
           recent_daily_rate AS recent_value, change_fraction AS change_value, alert
    FROM volume_check
    UNION ALL
    SELECT 'quality', flag_name, baseline_pct, recent_pct, NULL, NULL FROM quality_rates
    UNION ALL
    SELECT 'drift', *, true FROM drift_alerts
)
