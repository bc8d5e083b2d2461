-- uses: changes, baselines, spikes
WITH marked AS (
    SELECT
        *,
        minute_start <= lag(minute_start) OVER (PARTITION BY site ORDER BY minute_start)
            + INTERVAL 5 MINUTE AS continues
    FROM spikes
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY site ORDER BY minute_start)
            AS incident_no
    FROM marked
)
SELECT
    site,
    min(minute_start) AS started_at,
    max(minute_start) + INTERVAL 1 MINUTE AS ended_at,
    count(*) AS alerts,
    max(edits) AS peak_edits,
    arg_min(baseline, minute_start) AS opening_baseline,
    if(bool_or(severity = 'CRITICAL'), 'CRITICAL', 'WARNING') AS severity
FROM numbered
GROUP BY site, incident_no
