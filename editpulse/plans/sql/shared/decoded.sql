-- The payloads of "texts" as events. Text after the value and repeated names are not covered.
documents AS MATERIALIZED (SELECT *, if(json_valid(payload), payload, NULL) AS doc FROM texts),
decoded AS (
    SELECT
        *,
        coalesce(
            json_type(doc) = 'OBJECT'
            AND NOT list_has_any(
                json_type(
                    doc, ['id', 'type', 'wiki', 'title', 'user', 'server_name', 'comment']
                ),
                ['OBJECT', 'ARRAY']
            )
            AND coalesce(json_type(doc, 'meta'), 'NULL') IN ('NULL', 'OBJECT')
            AND coalesce(json_type(doc, 'length'), 'NULL') IN ('NULL', 'OBJECT')
            AND ((doc ->> 'bot') IS NULL OR flag IS NOT NULL)
            AND ((doc ->> 'timestamp') IS NULL OR numbers[1] IS NOT NULL)
            AND ((doc ->> '$.length.new') IS NULL OR try_cast(numbers[2] AS INT) IS NOT NULL)
            AND ((doc ->> '$.length.old') IS NULL OR try_cast(numbers[3] AS INT) IS NOT NULL),
            false
        ) AS valid,
        coalesce(doc ->> 'server_name', 'unknown') AS site,
        coalesce(doc ->> 'user', 'anonymous') AS editor,
        coalesce(flag, false) AS is_bot,
        coalesce(numbers[1], 0) AS change_epoch,
        coalesce(try_cast(numbers[2] AS INT), 0) AS length_new,
        coalesce(try_cast(numbers[3] AS INT), 0) AS length_old
    FROM (
        SELECT
            *,
            CASE
                WHEN (doc ->> 'bot') IN ('true', 'false') THEN (doc ->> 'bot') = 'true'
                WHEN json_type(doc, 'bot') LIKE '%BIGINT' THEN (doc ->> 'bot') <> '0'
            END AS flag,
            [
                try_cast(regexp_replace(number, '^"(-?\d+)"$|^(-?\d+)\.\d+$', '\1\2') AS BIGINT)
                FOR number IN
                    json_extract(doc, ['timestamp', '$.length.new', '$.length.old'])::VARCHAR[]
            ] AS numbers
        FROM documents
    )
)
