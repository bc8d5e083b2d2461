-- uses: messages
WITH ticks AS (
    SELECT unnest(generate_series(
        time_bucket(INTERVAL 1 MINUTE, min(record_time)), max(record_time), INTERVAL 1 MINUTE
    )) AS stored_at
    FROM result_records
),
snapshots AS (
    SELECT *
    FROM results JOIN ticks ON record_time <= stored_at
    WHERE (channel = 'stats' OR channel = 'bot-ratio' AND minute(stored_at) % 5 = 0)
        AND stored_at >= end_time - INTERVAL 24 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY channel, deployment_id, stored_at ORDER BY record_time DESC, message_id DESC
    ) = 1
),
answers AS (
    SELECT 'last-20' AS request, *
    FROM snapshots
    QUALIFY row_number() OVER (PARTITION BY channel, deployment_id ORDER BY stored_at DESC) <= 20
    UNION ALL
    SELECT 'range', *
    FROM snapshots
    WHERE stored_at BETWEEN '2025-04-13 12:15:00+00' AND '2025-04-13 12:45:00+00'
    UNION ALL
    SELECT 'latest', *, record_time
    FROM results
    WHERE channel <> 'alerts' AND record_time > end_time - INTERVAL 5 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY channel, deployment_id ORDER BY record_time DESC, message_id DESC
    ) = 1
)
SELECT
    deployment_id,
    channel,
    request,
    row_number() OVER (PARTITION BY deployment_id, channel, request ORDER BY stored_at)::INT
        AS position_no,
    stored_at,
    CASE
        WHEN channel = 'top-wikis' THEN NULL
        WHEN channel = 'bot-ratio' AND request <> 'latest' THEN stored_at
        ELSE window_start
    END AS window_start,
    CASE channel
        WHEN 'stats' THEN total_edits
        WHEN 'bot-ratio' THEN try(bot_edits + human_edits)
        ELSE try_cast(coalesce(list_sum((doc ->> '$[*].edits')::BIGINT[]), 0) AS BIGINT)
    END AS edits
FROM answers
