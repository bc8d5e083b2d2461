-- Events with the greatest time seen up to them, overall and in their partition.
arrivals AS (
    SELECT
        *,
        max(event_time) OVER (ORDER BY seq) AS stream_time,
        max(event_time) OVER (PARTITION BY partition_no ORDER BY seq) AS partition_time
    FROM changes
)
