-- uses: changes
WITH marked AS (
    SELECT
        *,
        size > 0
            AND page_length.new_len = lag(page_length.old_len) OVER page
            AND page_length.old_len = lag(page_length.new_len) OVER page
            AND editor <> lag(editor) OVER page AS is_revert
    FROM changes
    WHERE title IS NOT NULL
        AND change_type = 'edit'
        AND page_length.new_len IS NOT NULL
        AND page_length.old_len IS NOT NULL
    WINDOW page AS (PARTITION BY site, title ORDER BY event_time, seq)
)
SELECT
    site,
    title,
    count(*) AS edits,
    count(*) FILTER (is_revert) AS reverts,
    count(DISTINCT editor) FILTER (is_revert) AS reverting_users,
    min(event_time) FILTER (is_revert) AS first_revert_at,
    max(event_time) FILTER (is_revert) AS last_revert_at
FROM marked
GROUP BY site, title
HAVING reverts >= 3
