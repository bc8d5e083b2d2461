-- uses: record_instants, gate
SELECT partition_no, record_offset, record_time, record_value
FROM change_records JOIN gate ON moment = record_time
QUALIFY row_number() OVER (PARTITION BY record_time ORDER BY partition_no, record_offset) = 1
    AND json_valid(record_value)
