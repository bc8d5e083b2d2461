-- uses: changes, baselines, spikes
WITH users AS (
    SELECT site, minute_start, editor AS top_user, count(*) AS top_user_edits
    FROM changes
    GROUP BY site, minute_start, editor
    QUALIFY row_number() OVER (PARTITION BY site, minute_start ORDER BY count(*) DESC, editor) = 1
),
titles AS (
    SELECT site, minute_start, title AS top_title, count(*) AS title_edits
    FROM changes
    WHERE title IS NOT NULL
    GROUP BY site, minute_start, title
    QUALIFY row_number() OVER (PARTITION BY site, minute_start ORDER BY count(*) DESC, title) = 1
),
totals AS (
    SELECT
        site,
        minute_start,
        count(*) FILTER (is_bot) AS bot_edits,
        count(DISTINCT editor) AS unique_users
    FROM changes
    GROUP BY site, minute_start
)
SELECT
    site,
    minute_start AS window_start,
    edits,
    bot_edits,
    unique_users,
    top_user,
    top_user_edits,
    top_title,
    coalesce(title_edits, 0) AS top_title_edits
FROM spikes
JOIN totals USING (site, minute_start)
JOIN users USING (site, minute_start)
LEFT JOIN titles USING (site, minute_start)
