instants AS (SELECT DISTINCT record_time AS moment FROM change_records)
