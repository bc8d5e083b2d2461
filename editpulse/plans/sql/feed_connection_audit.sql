-- uses: line_texts, decoded
SELECT
    connection_id,
    min(received_at) AS first_at,
    max(received_at) AS last_at,
    count(*) AS total_lines,
    count(*) FILTER (coalesce(line_text, '') = '') AS empty_lines,
    count(*) FILTER (line_text <> '' AND payload IS NULL) AS skipped_lines,
    count(*) FILTER (payload IS NOT NULL AND NOT valid) AS rejected_lines,
    count(*) FILTER (valid) AS accepted_lines
FROM decoded
GROUP BY connection_id
