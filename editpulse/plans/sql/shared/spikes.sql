spikes AS (
    SELECT *, if(edits > 4 * baseline, 'CRITICAL', 'WARNING') AS severity
    FROM baselines
    WHERE edits > 2.5 * baseline
)
