-- uses: record_texts, decoded
WITH once AS (
    SELECT
        partition_no,
        record_offset,
        record_time,
        valid,
        record_key IS DISTINCT FROM site AS wrong_key,
        count(*) AS copies
    FROM decoded
    GROUP BY ALL
),
ordered AS (
    SELECT
        *,
        time_bucket(INTERVAL 1 HOUR, record_time) AS hour_start,
        max(record_time) OVER (PARTITION BY partition_no ORDER BY record_offset) AS stream_time
    FROM once
)
SELECT
    partition_no,
    hour_start,
    count(*) AS records,
    sum(copies - 1)::BIGINT AS extra_copies,
    count(*) / sum(count(*)) OVER (PARTITION BY hour_start) * 100 AS load_percentage,
    count(*) FILTER (NOT valid) AS invalid_values,
    count(*) FILTER (valid AND wrong_key) AS wrong_keys,
    count(*) FILTER (record_time < stream_time) AS out_of_order
FROM ordered
GROUP BY partition_no, hour_start
