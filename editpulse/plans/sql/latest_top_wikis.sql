-- uses: messages, live
WITH entries AS (
    SELECT *, unnest(doc -> '$[*]') AS entry, generate_subscripts(doc -> '$[*]', 1) AS place
    FROM live
    WHERE channel = 'top-wikis'
)
SELECT
    deployment_id,
    place::INT AS rank_no,
    message_id,
    expires_at,
    entry ->> 'wiki' AS wiki,
    coalesce((entry ->> 'edits')::BIGINT, 0) AS edits,
    coalesce((entry ->> 'percentage')::DOUBLE, 0) AS percentage
FROM entries
