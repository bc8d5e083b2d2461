-- uses: changes, baselines
WITH listed AS (
    SELECT minute_start AS window_start, site, rank_no FROM baselines WHERE rank_no <= 10
),
successors AS (
    SELECT window_start, lead(window_start) OVER (ORDER BY window_start) AS next_start
    FROM listed
    WHERE rank_no = 1
),
earlier AS (
    SELECT next_start AS window_start, site, rank_no AS previous_rank
    FROM listed JOIN successors USING (window_start)
    WHERE next_start IS NOT NULL
)
SELECT
    window_start,
    site,
    rank_no,
    previous_rank,
    CASE
        WHEN previous_rank IS NULL THEN 'entered'
        WHEN rank_no IS NULL THEN 'left'
        WHEN rank_no < previous_rank THEN 'up'
        WHEN rank_no > previous_rank THEN 'down'
        ELSE 'same'
    END AS movement
FROM listed FULL JOIN earlier USING (window_start, site)
