-- uses: changes, baselines
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT
        site,
        minute_start,
        edits,
        row_number() OVER (PARTITION BY site ORDER BY minute_start) AS turn
    FROM baselines
),
followed AS (
    SELECT *, edits::DOUBLE AS baseline FROM numbered WHERE turn = 1
    UNION ALL
    SELECT numbered.*, 0.8 * baseline + 0.2 * least(followed.edits, 2.5 * baseline)
    FROM followed
    JOIN numbered ON numbered.site = followed.site AND numbered.turn = followed.turn + 1
)
SELECT site, minute_start AS window_start, edits, baseline, edits / baseline AS multiple
FROM followed
