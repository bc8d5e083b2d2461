-- uses: changes
WITH kept AS (
    SELECT *
    FROM changes
    WHERE title IS NOT NULL AND change_type IN ('edit', 'new')
    QUALIFY change_id IS NULL
        OR row_number() OVER (PARTITION BY site, change_id ORDER BY event_time, seq) = 1
),
compared AS (
    SELECT *, abs(page_length.old_len::BIGINT - lag(page_length.new_len) OVER page) AS gap
    FROM kept
    WINDOW page AS (PARTITION BY site, title ORDER BY event_time, seq)
)
SELECT
    site,
    hour_start,
    count(*) AS checked_edits,
    count(*) FILTER (gap > 0) AS breaks,
    count(DISTINCT title) FILTER (gap > 0) AS broken_pages,
    sum(gap)::BIGINT AS unexplained_bytes
FROM compared
WHERE change_type = 'edit' AND gap IS NOT NULL
GROUP BY ALL
