stats AS (
    SELECT
        minute_start AS window_start,
        minute_start + INTERVAL 1 MINUTE AS window_end,
        count(*) AS total_edits,
        count(DISTINCT editor) AS unique_users,
        avg(size) AS avg_edit_size,
        count(*)::DOUBLE AS edits_per_minute
    FROM changes
    GROUP BY minute_start
)
