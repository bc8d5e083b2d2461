-- uses: record_texts, decoded, valid_changes, clock, stats
SELECT * FROM stats WHERE window_end + INTERVAL 10 SECOND <= (SELECT end_time FROM clock)
