-- uses: changes, clock
SELECT
    creation.seq,
    creation.site,
    creation.title,
    creation.event_time AS created_at,
    count(edit.seq) AS followups,
    min(edit.event_time) AS first_followup_at
FROM changes AS creation
LEFT JOIN (SELECT * FROM changes WHERE change_type = 'edit') AS edit
    ON edit.site = creation.site
    AND edit.title = creation.title
    AND edit.editor <> creation.editor
    AND edit.event_time BETWEEN creation.event_time AND creation.event_time + INTERVAL 30 MINUTE
WHERE creation.change_type = 'new'
    AND creation.title IS NOT NULL
    AND creation.event_time + INTERVAL 1830 SECOND <= (SELECT end_time FROM clock)
GROUP BY ALL
