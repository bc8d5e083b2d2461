-- The events of named users who were never flagged as bots.
persons AS (
    SELECT * FROM changes
    WHERE user_name IS NOT NULL
    QUALIFY NOT bool_or(is_bot) OVER (PARTITION BY user_name)
)
