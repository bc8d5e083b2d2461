-- uses: changes, baselines
SELECT
    minute_start AS window_start,
    count(*) AS active_sites,
    sum(edits)::BIGINT AS total_edits,
    arg_min(site, rank_no) AS top_site,
    max(edits) AS top_edits
FROM baselines
GROUP BY minute_start
