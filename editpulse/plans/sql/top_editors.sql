-- uses: changes
SELECT
    site,
    row_number() OVER (PARTITION BY site ORDER BY count(*) DESC, editor)::INT AS rank_no,
    editor AS user_name,
    count(*) AS edits,
    count(*) FILTER (is_bot) AS bot_edits,
    sum(size)::BIGINT AS total_size,
    count(*) / sum(count(*)) OVER (PARTITION BY site) * 100 AS percentage
FROM changes
GROUP BY site, editor
QUALIFY rank_no <= 10
