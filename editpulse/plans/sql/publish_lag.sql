-- uses: changes
WITH lags AS (
    SELECT
        site,
        epoch_us(event_time) // 1000000 AS published,
        if(change_epoch > 0, change_epoch, NULL) AS happened,
        published - happened AS lag
    FROM changes
),
ranked AS (
    SELECT
        *,
        100 * count(lag) OVER (PARTITION BY site ORDER BY lag) AS reached,
        count(lag) OVER (PARTITION BY site) AS total
    FROM lags
)
SELECT
    site,
    count(lag) AS timed,
    count(*) - count(lag) AS untimed,
    min(lag) FILTER (reached >= 50 * total) AS lag_p50,
    min(lag) FILTER (reached >= 95 * total) AS lag_p95,
    min(lag) FILTER (reached >= 99 * total) AS lag_p99,
    max(lag) AS lag_max,
    count(*) FILTER (published // 60 <> happened // 60) AS other_minute
FROM ranked
GROUP BY site
