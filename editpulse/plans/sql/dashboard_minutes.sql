-- uses: changes, stats, ratios, baselines, spikes
WITH raised AS (
    SELECT
        minute_start,
        count(*) FILTER (severity = 'WARNING') AS warnings,
        count(*) FILTER (severity = 'CRITICAL') AS criticals
    FROM spikes
    GROUP BY minute_start
)
SELECT
    stats.window_start,
    total_edits,
    unique_users,
    top.site AS top_site,
    top.percentage AS top_percentage,
    bot_percentage,
    coalesce(warnings, 0) AS warnings,
    coalesce(criticals, 0) AS criticals
FROM stats
JOIN baselines AS top ON top.minute_start = stats.window_start AND top.rank_no = 1
JOIN ratios ON ratios.window_start = time_bucket(INTERVAL 5 MINUTE, stats.window_start)
LEFT JOIN raised ON raised.minute_start = stats.window_start
