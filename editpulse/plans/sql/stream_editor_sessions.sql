-- uses: changes, clock
WITH marked AS (
    SELECT
        *,
        event_time <= lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time, seq)
            + INTERVAL 30 MINUTE AS continues
    FROM changes
    WHERE user_name IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (continues IS NOT TRUE)
            OVER (PARTITION BY user_name ORDER BY event_time, seq) AS session_no
    FROM marked
)
SELECT
    user_name,
    min(event_time) AS started_at,
    max(event_time) AS last_event_at,
    count(*) AS edits,
    count(*) FILTER (is_bot) AS bot_edits,
    count(DISTINCT site) AS sites,
    sum(size)::BIGINT AS total_size
FROM numbered
GROUP BY user_name, session_no
HAVING last_event_at + INTERVAL 1830 SECOND <= (SELECT end_time FROM clock)
