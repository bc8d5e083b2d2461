WITH histories AS (
    SELECT 'stats' AS history_name, snapshot_id, deployment_id, recorded_at, total_edits AS edits
    FROM stats_snapshots
    UNION ALL
    SELECT 'bot-ratio', snapshot_id, deployment_id, recorded_at, bot_edits + human_edits
    FROM ratio_snapshots
)
SELECT * FROM histories
WHERE recorded_at >= TIMESTAMPTZ '2025-04-13 12:00:00+00' - INTERVAL 24 HOUR
