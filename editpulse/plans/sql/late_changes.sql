-- uses: changes, arrivals
SELECT
    seq,
    unnest(['stats', 'top-wikis']) AS analysis,
    event_time,
    minute_start AS window_start,
    stream_time
FROM arrivals
WHERE minute_start + INTERVAL 70 SECOND <= stream_time
UNION ALL
SELECT seq, 'bot-ratio', event_time, five_start, stream_time
FROM arrivals
WHERE five_start + INTERVAL 330 SECOND <= stream_time
UNION ALL
SELECT seq, 'alerts', event_time, minute_start, partition_time
FROM arrivals
WHERE minute_start + INTERVAL 90 SECOND <= partition_time
