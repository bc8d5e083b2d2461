-- uses: changes
SELECT
    hour_start,
    site,
    kind AS change_type,
    count(*) AS edits,
    count(DISTINCT editor) AS unique_users,
    count(*) FILTER (is_bot) / count(*) * 100 AS bot_percentage,
    avg(size) AS avg_edit_size
FROM (SELECT *, coalesce(change_type, 'unknown') AS kind FROM changes)
GROUP BY CUBE (hour_start, site, kind)
HAVING count(*) > 0
