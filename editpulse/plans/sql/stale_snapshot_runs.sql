WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY deployment_id ORDER BY recorded_at, snapshot_id)
            - row_number() OVER (
                PARTITION BY deployment_id, window_start ORDER BY recorded_at, snapshot_id
            ) AS run_no
    FROM stats_snapshots
    WHERE window_start IS NOT NULL
)
SELECT
    first(snapshot_id ORDER BY recorded_at, snapshot_id) AS first_snapshot_id,
    deployment_id,
    window_start,
    min(recorded_at) AS first_recorded_at,
    max(recorded_at) AS last_recorded_at,
    count(*) AS snapshots
FROM numbered
GROUP BY deployment_id, window_start, run_no
HAVING count(DISTINCT recorded_at) > 1
