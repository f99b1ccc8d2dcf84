-- uses: share_comparison
SELECT complaint_type, baseline_share AS baseline_share_pct, recent_share AS recent_share_pct,
       change_points
FROM drifting(share_comparison)
