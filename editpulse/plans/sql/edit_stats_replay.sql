-- uses: changes, arrivals
WITH kept AS (
    SELECT
        minute_start AS window_start,
        count(*) AS total_edits,
        count(DISTINCT editor) AS unique_users,
        avg(size) AS avg_edit_size
    FROM arrivals
    WHERE minute_start + INTERVAL 70 SECOND > stream_time
    GROUP BY minute_start
),
advances AS (SELECT stream_time, min(seq) AS closed_by_seq FROM arrivals GROUP BY stream_time)
SELECT window_start, closed_by_seq, total_edits, unique_users, avg_edit_size
FROM kept ASOF JOIN advances ON window_start + INTERVAL 70 SECOND <= stream_time
