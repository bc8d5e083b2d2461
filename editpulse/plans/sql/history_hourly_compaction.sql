WITH minutes AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, coalesce(window_start, recorded_at)) AS minute_start
    FROM stats_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY deployment_id, minute_start ORDER BY recorded_at DESC, snapshot_id DESC
    ) = 1
)
SELECT
    deployment_id,
    time_bucket(INTERVAL 1 HOUR, minute_start) AS hour_start,
    count(*)::INT AS minutes_covered,
    sum(total_edits)::BIGINT AS total_edits,
    max(total_edits) AS peak_edits,
    max(unique_users) AS peak_users,
    coalesce(sum(avg_edit_size * total_edits) / nullif(sum(total_edits), 0), 0) AS avg_edit_size
FROM minutes
GROUP BY deployment_id, hour_start
