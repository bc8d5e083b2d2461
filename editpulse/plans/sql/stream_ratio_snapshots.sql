-- uses: messages
WITH ticks AS (
    SELECT unnest(generate_series(
        time_bucket(INTERVAL 5 MINUTE, min(record_time)), max(record_time), INTERVAL 5 MINUTE
    )) AS recorded_at
    FROM result_records
)
SELECT
    deployment_id,
    recorded_at,
    epoch_us(recorded_at) // 300000000 AS snapshot_id,
    bot_edits,
    human_edits,
    bot_percentage
FROM results JOIN ticks ON record_time <= recorded_at
WHERE channel = 'bot-ratio'
QUALIFY row_number() OVER (
    PARTITION BY deployment_id, recorded_at ORDER BY record_time DESC, message_id DESC
) = 1
