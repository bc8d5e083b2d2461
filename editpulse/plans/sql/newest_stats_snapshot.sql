SELECT
    deployment_id,
    snapshot_id,
    recorded_at,
    window_start,
    window_end,
    total_edits,
    unique_users,
    edits_per_minute,
    avg_edit_size
FROM stats_snapshots
QUALIFY row_number() OVER (
    PARTITION BY deployment_id ORDER BY recorded_at DESC, snapshot_id DESC
) = 1
