instants AS (SELECT DISTINCT event_time AS moment FROM wiki_changes)
