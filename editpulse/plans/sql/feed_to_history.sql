-- uses: line_texts, decoded, valid_changes, stats
WITH ticks AS (
    SELECT unnest(generate_series(
        time_bucket(INTERVAL 1 MINUTE, min(received_at)), max(received_at), INTERVAL 1 MINUTE
    )) AS recorded_at
    FROM feed_lines
)
SELECT recorded_at, window_start, total_edits, unique_users, avg_edit_size
FROM ticks ASOF JOIN stats ON recorded_at >= window_end + INTERVAL 10 SECOND
