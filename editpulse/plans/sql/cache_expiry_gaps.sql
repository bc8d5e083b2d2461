-- uses: messages
SELECT
    deployment_id,
    channel,
    record_time + INTERVAL 5 MINUTE AS expired_at,
    lead(record_time) OVER (PARTITION BY deployment_id, channel ORDER BY record_time) AS restored_at
FROM results
WHERE channel <> 'alerts'
QUALIFY restored_at > expired_at OR (restored_at IS NULL AND expired_at <= end_time)
