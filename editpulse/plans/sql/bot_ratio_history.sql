WITH last AS (
    SELECT * FROM ratio_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY deployment_id ORDER BY recorded_at DESC, snapshot_id DESC
    ) <= 20
)
SELECT
    deployment_id,
    row_number() OVER (PARTITION BY deployment_id ORDER BY recorded_at, snapshot_id)::INT
        AS position_no,
    recorded_at AS window_start,
    bot_edits,
    human_edits,
    bot_percentage
FROM last
