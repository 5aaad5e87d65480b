-- Minimum and maximum of each metric per id and hour.
WITH log_rows AS (@log_rows@), vib_rows AS (@vib_rows@), r AS (@long_readings@)
SELECT equipment_id, date_trunc('hour', event_time) AS window_start, metric,
       count(*) AS readings, min(value) AS min_value, max(value) AS max_value
FROM r GROUP BY 1, 2, 3
