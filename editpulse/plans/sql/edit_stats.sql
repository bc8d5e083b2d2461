-- uses: changes, stats
SELECT * FROM stats
