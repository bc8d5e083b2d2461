-- uses: changes, baselines
SELECT minute_start AS window_start, rank_no, site AS wiki, edits, percentage
FROM baselines
WHERE rank_no <= 10
