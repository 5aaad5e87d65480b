-- Per site and UTC day: registered machines that logged and their distinct
-- (machine, minute) pairs.
WITH log_rows AS (@log_rows@)
SELECT e.site_id, CAST(l.event_time AS DATE) AS day,
       count(DISTINCT l.equipment_id) AS machines,
       count(DISTINCT (l.equipment_id, date_trunc('minute', l.event_time))) AS active_minutes
FROM log_rows l JOIN equipment e ON l.equipment_id = e.equipment_id
WHERE l.event_time IS NOT NULL
GROUP BY 1, 2
