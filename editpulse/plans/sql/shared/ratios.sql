ratios AS (
    SELECT
        five_start AS window_start,
        count(*) FILTER (is_bot) AS bot_edits,
        count(*) FILTER (NOT is_bot) AS human_edits,
        bot_edits / count(*) * 100 AS bot_percentage
    FROM changes
    GROUP BY five_start
)
