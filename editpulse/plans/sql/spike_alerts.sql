-- uses: changes, baselines, spikes, alerts
SELECT * FROM alerts
