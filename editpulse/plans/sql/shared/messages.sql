-- Result messages with their validity. Ranges, repeated names and nested extras are not covered.
messages AS MATERIALIZED (
    SELECT
        *,
        coalesce(
            CASE
                WHEN channel = 'top-wikis' THEN json_type(doc) = 'ARRAY'
                    AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))
                    AND NOT list_has_any(json_type(doc, '$[*].*'), ['OBJECT', 'ARRAY'])
                WHEN channel IN ('stats', 'bot-ratio', 'alerts') THEN json_type(doc) = 'OBJECT'
                    AND NOT list_has_any(json_type(doc, '$.*'), ['OBJECT', 'ARRAY'])
            END
            AND list_count(numbers) = list_count(try_cast(numbers AS DOUBLE[])),
            false
        ) AS valid,
        max(record_time) OVER () AS end_time
    FROM (
        SELECT
            *,
            if(json_valid(record_value), record_value, NULL) AS doc,
            CASE channel
                WHEN 'stats' THEN doc ->> [
                    'windowStart', 'windowEnd', 'totalEdits', 'uniqueUsers', 'avgEditSize',
                    'editsPerMinute'
                ]
                WHEN 'top-wikis' THEN (doc ->> '$[*].edits') || (doc ->> '$[*].percentage')
                WHEN 'bot-ratio'
                    THEN doc ->> ['botEdits', 'humanEdits', 'botPercentage', 'windowStart']
                WHEN 'alerts' THEN doc ->> ['editCount', 'baseline', 'detectedAt']
            END AS numbers
        FROM result_records
    )
),
results AS (
    SELECT
        *,
        make_timestamptz(coalesce((doc ->> 'windowStart')::BIGINT, 0) * 1000) AS window_start,
        make_timestamptz(coalesce((doc ->> 'windowEnd')::BIGINT, 0) * 1000) AS window_end,
        coalesce((doc ->> 'totalEdits')::BIGINT, 0) AS total_edits,
        coalesce((doc ->> 'uniqueUsers')::BIGINT, 0) AS unique_users,
        coalesce((doc ->> 'avgEditSize')::DOUBLE, 0) AS avg_edit_size,
        coalesce((doc ->> 'editsPerMinute')::DOUBLE, 0) AS edits_per_minute,
        coalesce((doc ->> 'botEdits')::BIGINT, 0) AS bot_edits,
        coalesce((doc ->> 'humanEdits')::BIGINT, 0) AS human_edits,
        coalesce((doc ->> 'botPercentage')::DOUBLE, 0) AS bot_percentage
    FROM messages
    WHERE valid
)
