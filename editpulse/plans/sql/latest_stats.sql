-- uses: messages, live
SELECT
    deployment_id,
    message_id,
    expires_at,
    window_start,
    window_end,
    total_edits,
    unique_users,
    avg_edit_size,
    edits_per_minute
FROM live
WHERE channel = 'stats'
