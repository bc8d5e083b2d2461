-- uses: changes, clock
SELECT
    site,
    event_time AS last_event_at,
    event_time + INTERVAL 10 MINUTE AS detected_at,
    seq AS last_seq
FROM changes
QUALIFY (lead(event_time) OVER (PARTITION BY site ORDER BY event_time, seq) <= detected_at)
        IS NOT TRUE
    AND detected_at + INTERVAL 30 SECOND <= (SELECT end_time FROM clock)
