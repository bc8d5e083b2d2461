-- uses: line_texts, decoded
SELECT
    line_id,
    connection_id,
    received_at,
    substring(line_text, 1, 200) AS excerpt,
    if(doc IS NULL, 'malformed', 'mistyped') AS fault
FROM decoded
WHERE payload IS NOT NULL AND NOT valid
