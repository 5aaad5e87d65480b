-- Id-hour-metrics with at least 10 readings, all equal.
WITH log_rows AS (@log_rows@), vib_rows AS (@vib_rows@), r AS (@long_readings@)
SELECT equipment_id, date_trunc('hour', event_time) AS window_start, metric,
       count(*) AS readings, min(value) AS value
FROM r GROUP BY 1, 2, 3
HAVING count(*) >= 10 AND min(value) = max(value)
