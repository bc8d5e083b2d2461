-- uses: changes, arrivals
WITH windows AS (
    SELECT 1 AS minutes, minute_start AS window_start, stream_time FROM arrivals
    UNION ALL
    SELECT 5, five_start, stream_time FROM arrivals
),
settings AS (
    SELECT *, unnest([0, 10, 30, 60, 300]) AS grace_seconds
    FROM (SELECT unnest([1, 5]) AS window_minutes)
)
SELECT
    window_minutes,
    grace_seconds,
    count(window_start) AS dropped,
    count(window_start) / greatest((SELECT count(*) FROM changes), 1) * 100 AS dropped_percentage,
    count(DISTINCT window_start) AS windows_affected
FROM settings
LEFT JOIN windows
    ON minutes = window_minutes
    AND window_start + to_seconds(60 * window_minutes + grace_seconds) <= stream_time
GROUP BY window_minutes, grace_seconds
