-- uses: changes, arrivals
SELECT
    minute_start AS window_start,
    count(*) AS total_edits,
    count(DISTINCT editor) AS unique_users,
    avg(size) AS avg_edit_size,
    count(*) FILTER (minute_start + INTERVAL 70 SECOND <= stream_time) AS late_edits,
    CASE late_edits WHEN 0 THEN 'unchanged' WHEN total_edits THEN 'inserted' ELSE 'updated' END
        AS merge_action
FROM arrivals
GROUP BY minute_start
