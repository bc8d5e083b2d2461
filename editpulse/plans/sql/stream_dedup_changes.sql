-- uses: changes
SELECT seq, event_time, site, change_id
FROM changes
QUALIFY change_id IS NULL OR (
    event_time <= lag(event_time) OVER (PARTITION BY site, change_id ORDER BY event_time, seq)
        + INTERVAL 10 MINUTE
) IS NOT TRUE
