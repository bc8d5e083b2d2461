-- uses: changes
WITH cohorts AS (
    SELECT
        editor,
        min(hour_start) AS cohort_hour,
        count(*) OVER (PARTITION BY min(hour_start)) AS cohort_users
    FROM changes
    GROUP BY editor
)
SELECT
    cohort_hour,
    hour_start,
    count(DISTINCT editor) AS active_users,
    cohort_users,
    active_users / cohort_users * 100 AS percentage
FROM changes JOIN cohorts USING (editor)
GROUP BY cohort_hour, hour_start, cohort_users
