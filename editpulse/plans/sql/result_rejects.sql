-- uses: messages
SELECT
    message_id,
    deployment_id,
    channel,
    record_time,
    substring(record_value, 1, 200) AS excerpt,
    CASE
        WHEN channel NOT IN ('stats', 'top-wikis', 'bot-ratio', 'alerts') THEN 'misrouted'
        WHEN coalesce(record_value, '') = '' THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        ELSE 'mistyped'
    END AS fault
FROM messages
WHERE NOT valid
