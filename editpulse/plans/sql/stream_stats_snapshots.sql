-- uses: messages
WITH ticks AS (
    SELECT unnest(generate_series(
        time_bucket(INTERVAL 1 MINUTE, min(record_time)), max(record_time), INTERVAL 1 MINUTE
    )) AS recorded_at
    FROM result_records
)
SELECT
    deployment_id,
    recorded_at,
    epoch_us(recorded_at) // 60000000 AS snapshot_id,
    window_start,
    window_end,
    total_edits,
    unique_users,
    edits_per_minute,
    avg_edit_size
FROM results JOIN ticks ON record_time <= recorded_at
WHERE channel = 'stats'
QUALIFY row_number() OVER (
    PARTITION BY deployment_id, recorded_at ORDER BY record_time DESC, message_id DESC
) = 1
