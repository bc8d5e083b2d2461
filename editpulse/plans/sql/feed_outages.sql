-- uses: event_instants
SELECT
    lag(moment) OVER (ORDER BY moment) AS gap_start,
    moment AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
    epoch_us(gap_end) // 60000000 - epoch_us(gap_start) // 60000000 - 1 AS empty_minutes
FROM instants
QUALIFY gap_seconds > 60
