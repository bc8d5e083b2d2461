-- uses: line_texts, decoded
WITH fields AS (
    SELECT unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind, received_at
    FROM documents
)
SELECT
    field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS value_kind,
    count(*) AS line_count,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen,
    field_name IN (
        'id', 'type', 'wiki', 'title', 'user', 'bot', 'server_name', 'timestamp', 'length',
        'comment', 'meta'
    ) AS known
FROM fields
GROUP BY field_name, value_kind
