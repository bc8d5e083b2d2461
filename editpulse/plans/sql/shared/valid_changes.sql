-- The valid events of "decoded", in the shape of the archive.
changes AS (
    SELECT
        *,
        abs(length_new::BIGINT - length_old) AS size,
        time_bucket(INTERVAL 1 MINUTE, event_time) AS minute_start,
        time_bucket(INTERVAL 5 MINUTE, event_time) AS five_start
    FROM decoded
    WHERE valid
)
