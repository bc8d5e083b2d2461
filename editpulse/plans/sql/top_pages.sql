-- uses: changes
SELECT
    hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, site, title)::INT AS rank_no,
    site,
    title,
    count(*) AS edits,
    count(*) FILTER (is_bot) AS bot_edits,
    count(DISTINCT editor) AS unique_users
FROM changes
WHERE title IS NOT NULL
GROUP BY hour_start, site, title
QUALIFY rank_no <= 10
