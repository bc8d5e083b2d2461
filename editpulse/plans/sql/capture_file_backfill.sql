-- uses: line_texts, decoded
SELECT
    make_timestamptz(change_epoch // 60 * 60000000) AS window_start,
    site,
    count(*) AS edits,
    count(*) FILTER (is_bot) AS bot_edits
FROM decoded
WHERE valid AND change_epoch BETWEEN 0 AND 253402300799
GROUP BY ALL
