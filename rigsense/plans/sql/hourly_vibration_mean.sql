-- Hourly vibration means of plain-decimal values per id as sent.
WITH vib_rows AS (@vib_rows@)
SELECT equipment_id, date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 hour AS window_end,
       CASE WHEN min(vibration_hz) = max(vibration_hz) THEN min(vibration_hz) ELSE avg(vibration_hz) END AS avg_vib, count(*) AS readings
FROM vib_rows WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
