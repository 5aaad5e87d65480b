-- Log and vibration rollups per id and $1 bucket, full outer joined on plain
-- equality (null ids never match), before any fill.  Needs log_rows, vib_rows.
WITH lh AS (
  SELECT equipment_id, date_trunc('$1', event_time) AS window_start,
         CASE WHEN min(engine_temp) = max(engine_temp) THEN min(engine_temp) ELSE avg(engine_temp) END AS avg_temp, CASE WHEN min(hydraulic_psi) = max(hydraulic_psi) THEN min(hydraulic_psi) ELSE avg(hydraulic_psi) END AS avg_psi, CASE WHEN min(rpm) = max(rpm) THEN min(rpm) ELSE avg(rpm) END AS avg_rpm,
         count(*) AS log_readings
  FROM log_rows WHERE event_time IS NOT NULL GROUP BY ALL
), vh AS (
  SELECT equipment_id, date_trunc('$1', event_time) AS window_start,
         CASE WHEN min(vibration_hz) = max(vibration_hz) THEN min(vibration_hz) ELSE avg(vibration_hz) END AS avg_vib, count(*) AS vibration_readings
  FROM vib_rows WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT coalesce(l.equipment_id, v.equipment_id) AS equipment_id,
       coalesce(l.window_start, v.window_start) AS window_start,
       coalesce(l.window_start, v.window_start) + INTERVAL 1 $1 AS window_end,
       l.avg_temp, l.avg_psi, l.avg_rpm, v.avg_vib,
       coalesce(l.log_readings, 0) AS log_readings,
       coalesce(v.vibration_readings, 0) AS vibration_readings
FROM lh l FULL OUTER JOIN vh v
  ON l.equipment_id = v.equipment_id AND l.window_start = v.window_start
