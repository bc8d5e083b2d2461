-- uses: changes, ratios
SELECT * FROM ratios
