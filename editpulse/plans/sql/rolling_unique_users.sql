-- uses: changes
WITH active AS (SELECT DISTINCT minute_start, editor FROM changes)
SELECT
    window_start,
    count(DISTINCT editor) FILTER (minute_start = window_start) AS users_1m,
    count(DISTINCT editor) FILTER (minute_start >= window_start - INTERVAL 4 MINUTE) AS users_5m,
    count(DISTINCT editor) AS users_60m
FROM (SELECT DISTINCT minute_start AS window_start FROM active)
JOIN active ON minute_start BETWEEN window_start - INTERVAL 59 MINUTE AND window_start
GROUP BY window_start
