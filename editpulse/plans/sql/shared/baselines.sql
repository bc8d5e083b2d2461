-- Each site's minutes with the mean of up to five before them, and their rank in the minute.
baselines AS (
    SELECT
        site,
        minute_start,
        count(*) AS edits,
        count(*) OVER earlier AS baseline_windows,
        avg(count(*)) OVER earlier AS baseline,
        row_number() OVER (PARTITION BY minute_start ORDER BY count(*) DESC, site)::INT AS rank_no,
        count(*) / sum(count(*)) OVER (PARTITION BY minute_start) * 100 AS percentage
    FROM changes
    GROUP BY site, minute_start
    WINDOW earlier AS (
        PARTITION BY site ORDER BY minute_start ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
    )
)
