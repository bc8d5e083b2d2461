WITH last AS (
    SELECT * FROM stats_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY deployment_id ORDER BY recorded_at DESC, snapshot_id DESC
    ) <= 20
)
SELECT
    deployment_id,
    row_number() OVER (PARTITION BY deployment_id ORDER BY recorded_at, snapshot_id)::INT
        AS position_no,
    coalesce(window_start, recorded_at) AS window_start,
    coalesce(window_end, recorded_at) AS window_end,
    total_edits,
    unique_users,
    edits_per_minute,
    avg_edit_size
FROM last
