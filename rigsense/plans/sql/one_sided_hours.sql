-- Hours of non-null ids with rows in exactly one feed, for ids seen in the
-- vibration feed.
WITH log_rows AS (@log_rows@), vib_rows AS (@vib_rows@), aligned AS (@aligned(hour)@)
SELECT equipment_id, window_start,
       CASE WHEN log_readings > 0 THEN 'log' ELSE 'vibration' END AS present,
       greatest(log_readings, vibration_readings) AS readings
FROM aligned
WHERE equipment_id IS NOT NULL
  AND (log_readings = 0 OR vibration_readings = 0)
  AND equipment_id IN (SELECT equipment_id FROM vib_rows
                       WHERE event_time IS NOT NULL AND equipment_id IS NOT NULL)
