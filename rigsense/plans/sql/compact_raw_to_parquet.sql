-- Both feeds as one typed layer with the landing date.
WITH log_rows AS (@log_rows@), vib_rows AS (@vib_rows@)
SELECT 'log' AS feed, event_time, equipment_id, engine_temp, hydraulic_psi, rpm,
       CAST(NULL AS DOUBLE) AS vibration_hz, file_date FROM log_rows
UNION ALL
SELECT 'vibration', event_time, equipment_id, NULL, NULL, NULL, vibration_hz, file_date FROM vib_rows
