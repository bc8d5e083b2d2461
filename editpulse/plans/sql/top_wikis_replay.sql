-- uses: changes, arrivals, clock
SELECT
    minute_start AS window_start,
    row_number() OVER (PARTITION BY minute_start ORDER BY count(*) DESC, site)::INT AS rank_no,
    site AS wiki,
    count(*) AS edits,
    count(*) / sum(count(*)) OVER (PARTITION BY minute_start) * 100 AS percentage
FROM arrivals
WHERE minute_start + INTERVAL 70 SECOND > stream_time
    AND minute_start + INTERVAL 70 SECOND <= (SELECT end_time FROM clock)
GROUP BY minute_start, site
QUALIFY rank_no <= 10
