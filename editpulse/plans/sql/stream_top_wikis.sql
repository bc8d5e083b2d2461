-- uses: record_texts, decoded, valid_changes, clock, baselines
SELECT minute_start AS window_start, rank_no, site AS wiki, edits, percentage
FROM baselines
WHERE rank_no <= 10 AND minute_start + INTERVAL 70 SECOND <= (SELECT end_time FROM clock)
