-- The event archive with the analyses' defaults and windows.
changes AS (
    SELECT
        *,
        coalesce(server_name, 'unknown') AS site,
        coalesce(user_name, 'anonymous') AS editor,
        coalesce(bot, false) AS is_bot,
        abs(coalesce(page_length.new_len, 0)::BIGINT - coalesce(page_length.old_len, 0)) AS size,
        time_bucket(INTERVAL 1 MINUTE, event_time) AS minute_start,
        time_bucket(INTERVAL 5 MINUTE, event_time) AS five_start,
        time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start
    FROM wiki_changes
)
