-- uses: archived_texts, decoded, archived_changes, stats, ratios, baselines, spikes
SELECT
    'stats' AS analysis,
    window_start,
    NULL AS wiki,
    NULL AS rank_no,
    total_edits AS edits,
    unique_users,
    avg_edit_size AS measure,
    NULL AS severity
FROM stats
UNION ALL
SELECT 'top-wikis', minute_start, site, rank_no, edits, NULL, percentage, NULL
FROM baselines
WHERE rank_no <= 10
UNION ALL
SELECT 'bot-ratio', window_start, NULL, NULL, bot_edits + human_edits, NULL, bot_percentage, NULL
FROM ratios
UNION ALL
SELECT 'alerts', minute_start, site, NULL, edits, NULL, baseline, severity
FROM spikes
