clock AS (SELECT max(event_time) AS end_time FROM changes)
