WITH ratios AS (
    SELECT * FROM ratio_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY deployment_id, recorded_at ORDER BY snapshot_id DESC
    ) = 1
)
SELECT
    stats.snapshot_id,
    stats.deployment_id,
    stats.recorded_at,
    total_edits,
    ratios.snapshot_id AS ratio_snapshot_id,
    ratios.recorded_at AS ratio_recorded_at,
    bot_percentage
FROM stats_snapshots AS stats
ASOF LEFT JOIN ratios
    ON stats.deployment_id = ratios.deployment_id AND stats.recorded_at >= ratios.recorded_at
