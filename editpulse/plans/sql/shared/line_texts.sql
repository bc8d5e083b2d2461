-- Feed lines with their payload, if it starts like an object.
texts AS (
    SELECT * EXCLUDE (text), received_at AS event_time, if(text LIKE '{%', text, NULL) AS payload
    FROM (
        SELECT
            *,
            if(
                line_text LIKE 'data:%',
                regexp_replace(line_text[6:], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                line_text
            ) AS text
        FROM feed_lines
    )
)
