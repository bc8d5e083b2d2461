-- uses: messages
SELECT
    message_id,
    deployment_id,
    doc ->> 'alertId' AS alert_id,
    doc ->> 'wiki' AS wiki,
    doc ->> 'severity' AS severity,
    coalesce((doc ->> 'editCount')::BIGINT, 0) AS edit_count,
    coalesce((doc ->> 'baseline')::DOUBLE, 0) AS baseline,
    make_timestamptz(coalesce((doc ->> 'detectedAt')::BIGINT, 0) * 1000) AS detected_at,
    doc ->> 'message' AS message,
    count(*) OVER alert AS deliveries
FROM results
WHERE channel = 'alerts'
WINDOW alert AS (PARTITION BY deployment_id, alert_id, if(alert_id IS NULL, message_id, NULL))
QUALIFY row_number() OVER (alert ORDER BY record_time, message_id) = 1
