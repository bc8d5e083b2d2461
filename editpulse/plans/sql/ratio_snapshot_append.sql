-- uses: messages
WITH ticks AS (
    SELECT unnest(generate_series(
        TIMESTAMPTZ '2025-04-13 12:00:00+00',
        TIMESTAMPTZ '2025-04-13 13:00:00+00',
        INTERVAL 5 MINUTE
    )) AS recorded_at
),
due AS (
    SELECT deployment_id, recorded_at, bot_edits, human_edits, bot_percentage
    FROM results JOIN ticks ON record_time <= recorded_at
    WHERE channel = 'bot-ratio'
    QUALIFY row_number() OVER (
        PARTITION BY deployment_id, recorded_at ORDER BY record_time DESC, message_id DESC
    ) = 1
)
SELECT * FROM due ANTI JOIN ratio_snapshots USING (deployment_id, recorded_at)
