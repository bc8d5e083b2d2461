-- uses: messages, live
SELECT deployment_id, message_id, expires_at, window_start, bot_edits, human_edits, bot_percentage
FROM live
WHERE channel = 'bot-ratio'
