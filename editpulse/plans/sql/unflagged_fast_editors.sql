WITH paced AS (
    SELECT
        user_name,
        event_time,
        count(*) OVER (
            PARTITION BY user_name ORDER BY epoch_us(event_time)
            RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
        ) AS pace
    FROM wiki_changes
    WHERE user_name IS NOT NULL AND bot IS NOT TRUE
)
SELECT
    user_name,
    max(pace) AS peak_edits,
    first(event_time ORDER BY pace DESC, event_time) AS peak_at,
    count(*) AS unflagged_edits
FROM paced
GROUP BY user_name
HAVING peak_edits >= 10
