-- Rows landed after their UTC event date, per feed, id and delay in days.
WITH log_rows AS (@log_rows@), vib_rows AS (@vib_rows@),
     r AS (SELECT 'log' AS feed, equipment_id, event_time, file_date FROM log_rows
           UNION ALL SELECT 'vibration', equipment_id, event_time, file_date FROM vib_rows),
     d AS (SELECT *, CAST(file_date - CAST(event_time AS DATE) AS INTEGER) AS delay_days
           FROM r WHERE equipment_id IS NOT NULL AND event_time IS NOT NULL)
SELECT feed, equipment_id, delay_days, count(*) AS readings, min(event_time) AS first_event,
       max(event_time) AS last_event
FROM d WHERE delay_days >= 1 GROUP BY 1, 2, 3
