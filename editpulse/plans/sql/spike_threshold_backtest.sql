-- uses: changes, baselines
WITH lengths AS (SELECT site, minute_start, edits, unnest([3, 5, 10]) AS length FROM baselines),
trials AS (
    SELECT
        *,
        sum(edits) OVER earlier AS earlier_edits,
        count(*) OVER earlier AS earlier_minutes
    FROM lengths
    WINDOW earlier AS (
        PARTITION BY site, length ORDER BY minute_start
        ROWS BETWEEN length PRECEDING AND 1 PRECEDING
    )
),
settings AS (
    SELECT *, unnest([200, 250, 300, 400, 500]) AS threshold_percent
    FROM (SELECT unnest([3, 5, 10]) AS baseline_windows)
)
SELECT
    baseline_windows,
    threshold_percent,
    count(site) AS alerts,
    count(DISTINCT site) AS alerted_sites,
    count(DISTINCT minute_start) AS alerted_minutes
FROM settings
LEFT JOIN trials
    ON length = baseline_windows
    AND 100 * edits * earlier_minutes > threshold_percent * earlier_edits
GROUP BY baseline_windows, threshold_percent
