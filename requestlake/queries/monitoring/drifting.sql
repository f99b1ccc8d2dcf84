-- A template: the rows of {0} whose shares pass both drift thresholds.
SELECT *, round(recent_share - baseline_share, 3) AS change_points
FROM {0}
WHERE abs(recent_share - baseline_share) >= 1
  AND (baseline_share = 0 OR abs(recent_share - baseline_share) / baseline_share >= 0.25)
