-- uses: changes, clock
SELECT
    site,
    minute_start - to_minutes(back) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS edits,
    count(*) / 5 AS edits_per_minute,
    count(*) FILTER (is_bot) / count(*) * 100 AS bot_percentage
FROM (SELECT *, unnest(range(5)) AS back FROM changes)
WHERE window_start + INTERVAL 330 SECOND <= (SELECT end_time FROM clock)
GROUP BY site, window_start
