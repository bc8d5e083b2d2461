-- The newest valid message per deployment and channel at the default time, if it is still live.
live AS (
    SELECT * FROM (
        SELECT *, record_time + INTERVAL 5 MINUTE AS expires_at
        FROM results
        WHERE record_time <= TIMESTAMPTZ '2025-04-13 12:50:00+00'
        QUALIFY row_number() OVER (
            PARTITION BY deployment_id, channel ORDER BY record_time DESC, message_id DESC
        ) = 1
    )
    WHERE expires_at > TIMESTAMPTZ '2025-04-13 12:50:00+00'
)
