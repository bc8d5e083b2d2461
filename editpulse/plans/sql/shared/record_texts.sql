texts AS (SELECT *, record_time AS event_time, record_value AS payload FROM change_records)
