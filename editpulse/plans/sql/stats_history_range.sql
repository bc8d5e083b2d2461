SELECT
    snapshot_id,
    deployment_id,
    row_number() OVER (PARTITION BY deployment_id ORDER BY recorded_at, snapshot_id)::INT
        AS position_no,
    recorded_at,
    coalesce(window_start, recorded_at) AS window_start,
    coalesce(window_end, recorded_at) AS window_end,
    total_edits,
    unique_users,
    edits_per_minute,
    avg_edit_size
FROM stats_snapshots
WHERE recorded_at
    BETWEEN TIMESTAMPTZ '2025-04-12 12:00:00+00' AND TIMESTAMPTZ '2025-04-13 11:45:00+00'
