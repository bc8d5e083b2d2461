-- uses: changes, event_instants, gate
WITH passed AS (
    SELECT min(seq) AS seq FROM changes JOIN gate ON moment = event_time GROUP BY event_time
)
SELECT
    site,
    count(*) AS edits,
    count(passed.seq) AS shown,
    count(*) / (SELECT count(*) FROM changes) * 100 AS event_percentage,
    count(passed.seq) / (SELECT count(*) FROM passed) * 100 AS feed_percentage
FROM changes LEFT JOIN passed ON passed.seq = changes.seq
GROUP BY site
