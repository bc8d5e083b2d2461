-- uses: changes, baselines
SELECT
    site,
    minute_start AS window_start,
    edits,
    baseline_windows::INT AS baseline_windows,
    coalesce(baseline, 0) AS baseline
FROM baselines
