-- uses: event_instants, gate
SELECT seq, event_time, server_name, change_type, title, user_name
FROM wiki_changes JOIN gate ON moment = event_time
QUALIFY row_number() OVER (PARTITION BY event_time ORDER BY seq) = 1
