-- uses: messages
WITH kept AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, window_start) AS five_start
    FROM results
    WHERE channel IN ('stats', 'bot-ratio')
    QUALIFY row_number() OVER (
        PARTITION BY
            deployment_id,
            channel,
            time_bucket(to_minutes(if(channel = 'stats', 1, 5)), window_start)
        ORDER BY record_time DESC, message_id DESC
    ) = 1
)
SELECT
    deployment_id,
    five_start AS window_start,
    count(*) FILTER (channel = 'stats')::INT AS stats_minutes,
    coalesce(sum(total_edits) FILTER (channel = 'stats'), 0)::BIGINT AS stats_edits,
    max(bot_edits + human_edits) FILTER (channel = 'bot-ratio') AS ratio_edits,
    CASE
        WHEN stats_minutes < 5 OR ratio_edits IS NULL THEN 'incomplete'
        WHEN stats_edits = ratio_edits THEN 'equal'
        ELSE 'differs'
    END AS verdict
FROM kept
GROUP BY deployment_id, five_start
