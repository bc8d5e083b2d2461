-- The valid events of "decoded", at their own time if they have no record time.
changes AS (
    SELECT
        *,
        abs(length_new::BIGINT - length_old) AS size,
        coalesce(record_time, try(make_timestamptz(change_epoch * 1000000))) AS event_time,
        time_bucket(INTERVAL 1 MINUTE, event_time) AS minute_start,
        time_bucket(INTERVAL 5 MINUTE, event_time) AS five_start
    FROM decoded
    WHERE valid AND (record_time IS NOT NULL OR change_epoch BETWEEN 0 AND 253402300799)
)
