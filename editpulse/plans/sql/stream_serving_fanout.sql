-- uses: messages
WITH channels AS (
    SELECT
        deployment_id,
        channel,
        count(*) FILTER (valid) AS delivered,
        count(*) FILTER (NOT valid) AS skipped,
        last(message_id ORDER BY record_time, message_id) FILTER (
            valid AND channel <> 'alerts' AND record_time + INTERVAL 5 MINUTE > end_time
        ) AS live_message_id,
        CASE channel WHEN 'stats' THEN 60000000 WHEN 'bot-ratio' THEN 300000000 END AS step,
        epoch_us(min(greatest(record_time, end_time - INTERVAL 24 HOUR)) FILTER (valid)) AS since,
        epoch_us(max(end_time)) AS until
    FROM messages
    GROUP BY deployment_id, channel
)
SELECT
    * EXCLUDE (step, since, until),
    coalesce(until // step - (since - 1) // step, 0) AS snapshots
FROM channels
