-- uses: messages
WITH entries AS (
    SELECT *, NULL AS message_id FROM latest_cache
    UNION ALL
    SELECT
        deployment_id,
        channel,
        record_value,
        record_time,
        record_time + INTERVAL 5 MINUTE,
        message_id
    FROM results
    WHERE channel <> 'alerts'
)
SELECT * EXCLUDE (message_id) FROM entries
QUALIFY row_number() OVER (
    PARTITION BY deployment_id, channel ORDER BY written_at DESC, message_id DESC NULLS LAST
) = 1
