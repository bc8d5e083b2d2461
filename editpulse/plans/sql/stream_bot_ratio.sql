-- uses: record_texts, decoded, valid_changes, clock, ratios
SELECT * FROM ratios WHERE window_start + INTERVAL 330 SECOND <= (SELECT end_time FROM clock)
