-- uses: line_texts, decoded, valid_changes, stats, ratios, baselines, spikes
WITH ticks AS (
    SELECT unnest(generate_series(
        time_bucket(INTERVAL 1 MINUTE, min(received_at)), max(received_at), INTERVAL 1 MINUTE
    )) AS tick_at
    FROM feed_lines
)
SELECT
    tick_at,
    stats.window_start AS stats_window_start,
    total_edits,
    unique_users,
    (
        SELECT max_by(bot_percentage, ratios.window_start)
        FROM ratios
        WHERE ratios.window_start + INTERVAL 330 SECOND <= time_bucket(INTERVAL 5 MINUTE, tick_at)
    ) AS bot_percentage,
    (
        SELECT site
        FROM baselines
        WHERE minute_start = stats.window_start
            AND rank_no = 1
            AND tick_at < minute_start + INTERVAL 370 SECOND
    ) AS top_site,
    (SELECT count(*) FROM spikes WHERE minute_start + INTERVAL 2 MINUTE = tick_at) AS alerts
FROM ticks ASOF JOIN stats ON tick_at >= window_end + INTERVAL 10 SECOND
