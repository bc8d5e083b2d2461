-- uses: record_texts, decoded, valid_changes, clock, baselines, spikes, alerts
SELECT * FROM alerts WHERE detected_at <= (SELECT end_time FROM clock)
