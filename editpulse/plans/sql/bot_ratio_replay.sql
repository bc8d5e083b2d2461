-- uses: changes, arrivals, clock
SELECT
    five_start AS window_start,
    count(*) FILTER (is_bot) AS bot_edits,
    count(*) FILTER (NOT is_bot) AS human_edits,
    bot_edits / count(*) * 100 AS bot_percentage
FROM arrivals
WHERE five_start + INTERVAL 330 SECOND > stream_time
    AND five_start + INTERVAL 330 SECOND <= (SELECT end_time FROM clock)
GROUP BY five_start
