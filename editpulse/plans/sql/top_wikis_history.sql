-- uses: messages
WITH entries AS (
    SELECT *, unnest(doc -> '$[*]') AS entry, generate_subscripts(doc -> '$[*]', 1) AS place
    FROM results
    WHERE channel = 'top-wikis'
)
SELECT
    message_id,
    place::INT AS rank_no,
    deployment_id,
    record_time,
    entry ->> 'wiki' AS wiki,
    coalesce((entry ->> 'edits')::BIGINT, 0) AS edits,
    coalesce((entry ->> 'percentage')::DOUBLE, 0) AS percentage
FROM entries
