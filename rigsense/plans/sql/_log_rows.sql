-- Typed log layer: one row per raw log row.
SELECT
  @event_time("timestamp")@ AS event_time,
  equipment_id,
  CASE WHEN isnan(metrics.engine_temp_c) THEN NULL ELSE metrics.engine_temp_c END AS engine_temp,
  CASE WHEN isnan(metrics.hydraulic_psi) THEN NULL ELSE metrics.hydraulic_psi END AS hydraulic_psi,
  CASE WHEN isnan(metrics.rpm) THEN NULL ELSE metrics.rpm END AS rpm,
  TRY_CAST(file_date AS DATE) AS file_date
FROM sensor_logs
