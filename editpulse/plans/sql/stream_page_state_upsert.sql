-- uses: changes
SELECT
    site,
    title,
    count(*) AS edits,
    max(event_time) AS last_event_at,
    last(editor ORDER BY event_time, seq) AS last_user,
    last(page_length.new_len ORDER BY event_time, seq) FILTER (page_length.new_len IS NOT NULL)
        AS current_length
FROM changes
WHERE title IS NOT NULL
GROUP BY site, title
