-- Each record once at its record time, and each feed line without a time.
texts AS (
    SELECT record_time, record_value AS payload FROM (SELECT DISTINCT * FROM change_records)
    UNION ALL
    SELECT NULL, regexp_replace(line_text, '^data:[\x00-\x20]*|[\x00-\x20]+$', '', 'g') AS payload
    FROM feed_lines
    WHERE payload LIKE '{%'
)
