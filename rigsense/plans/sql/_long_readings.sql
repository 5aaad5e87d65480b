-- Usable readings of both feeds as (id, time, metric, value).  Needs
-- log_rows, vib_rows.
SELECT * FROM (
  SELECT equipment_id, event_time, 'engine_temp_c' AS metric, engine_temp AS value FROM log_rows
  UNION ALL SELECT equipment_id, event_time, 'hydraulic_psi', hydraulic_psi FROM log_rows
  UNION ALL SELECT equipment_id, event_time, 'rpm', rpm FROM log_rows
  UNION ALL SELECT equipment_id, event_time, 'vibration_hz', vibration_hz FROM vib_rows)
WHERE equipment_id IS NOT NULL AND event_time IS NOT NULL AND value IS NOT NULL
