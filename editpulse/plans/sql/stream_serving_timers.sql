-- uses: messages
WITH clock AS (
    SELECT min(record_time) AS first_time, max(record_time) + INTERVAL 1 HOUR AS last_time
    FROM result_records
),
ticks AS (
    SELECT unnest(generate_series(
        time_bucket(INTERVAL 1 MINUTE, first_time), last_time, INTERVAL 1 MINUTE
    )) AS recorded_at
    FROM clock
),
original AS (
    SELECT 'stats' AS history_name, deployment_id, recorded_at, snapshot_id AS kept_id, total_edits,
        NULL AS bot_edits, NULL AS human_edits
    FROM stats_snapshots
    UNION ALL
    SELECT 'bot-ratio', deployment_id, recorded_at, snapshot_id, NULL, bot_edits, human_edits
    FROM ratio_snapshots
),
due AS (
    SELECT
        channel AS history_name,
        deployment_id,
        recorded_at,
        NULL,
        if(channel = 'stats', total_edits, NULL),
        if(channel = 'stats', NULL, bot_edits),
        if(channel = 'stats', NULL, human_edits)
    FROM results JOIN ticks ON record_time <= recorded_at
    WHERE channel = 'stats' OR channel = 'bot-ratio' AND minute(recorded_at) % 5 = 0
    QUALIFY row_number() OVER (
        PARTITION BY channel, deployment_id, recorded_at ORDER BY record_time DESC, message_id DESC
    ) = 1
)
SELECT *
FROM (
    FROM original
    UNION ALL
    FROM due ANTI JOIN original USING (history_name, deployment_id, recorded_at)
)
WHERE recorded_at >= (SELECT time_bucket(INTERVAL 1 HOUR, last_time) - INTERVAL 24 HOUR FROM clock)
