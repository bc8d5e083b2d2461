-- uses: changes, arrivals
WITH counted AS (
    SELECT
        partition_no,
        site AS wiki,
        minute_start AS window_start,
        count(*) AS edit_count,
        avg(count(*)) OVER (
            PARTITION BY partition_no, site ORDER BY minute_start
            ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
        ) AS baseline
    FROM arrivals
    WHERE minute_start + INTERVAL 90 SECOND > partition_time
    GROUP BY partition_no, site, minute_start
),
clocks AS (SELECT partition_no, max(event_time) AS end_time FROM changes GROUP BY partition_no)
SELECT
    partition_no,
    wiki,
    window_start,
    if(edit_count > 4 * baseline, 'CRITICAL', 'WARNING') AS severity,
    edit_count,
    baseline
FROM counted JOIN clocks USING (partition_no)
WHERE edit_count > 2.5 * baseline AND window_start + INTERVAL 90 SECOND <= end_time
