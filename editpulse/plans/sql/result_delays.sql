-- uses: messages
WITH minutes AS (
    SELECT
        deployment_id,
        epoch_us(window_start) // 60000000 AS minute_no,
        (epoch_us(min(record_time)) - minute_no * 60000000 - 70000000) / 1e6 AS delay
    FROM results
    WHERE channel = 'stats' AND epoch_us(window_start) <> 0
    GROUP BY deployment_id, minute_no
)
SELECT
    deployment_id,
    count(*) AS published_minutes,
    max(minute_no) - min(minute_no) + 1 - count(*) AS missing_minutes,
    count(*) FILTER (delay > 60) AS overdue_minutes,
    avg(delay) AS mean_delay_seconds,
    max(delay) AS max_delay_seconds
FROM minutes
GROUP BY deployment_id
