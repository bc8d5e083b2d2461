SELECT row_number() OVER (ORDER BY seq) AS published, seq, event_time, wiki, change_type, user_name
FROM wiki_changes
QUALIFY published % 1000 = 0
