WITH marked AS (
    SELECT
        partition_no,
        time_bucket(INTERVAL 1 MINUTE, record_time) AS window_start,
        window_start + INTERVAL 90 SECOND <= max(record_time) OVER (
            PARTITION BY partition_no ORDER BY record_offset
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS late
    FROM change_records
)
SELECT
    partition_no,
    window_start,
    count(*) FILTER (late IS NOT TRUE) AS on_time_rows,
    count(*) FILTER (late) AS late_rows
FROM marked
GROUP BY partition_no, window_start
