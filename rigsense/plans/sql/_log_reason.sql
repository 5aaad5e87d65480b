-- First failing quarantine rule of a raw log row, NULL when clean.
CASE
  WHEN equipment_id IS NULL OR trim(equipment_id) = '' THEN 'null_id'
  WHEN @event_time("timestamp")@ IS NULL THEN 'bad_time'
  WHEN @event_time("timestamp")@ < TIMESTAMP '2026-01-01'
    OR @event_time("timestamp")@ > CAST(TRY_CAST(file_date AS DATE) + 1 AS TIMESTAMP) THEN 'out_of_span'
  WHEN metrics IS NULL
    OR (coalesce(isnan(metrics.engine_temp_c), TRUE) AND coalesce(isnan(metrics.hydraulic_psi), TRUE)
        AND coalesce(isnan(metrics.rpm), TRUE)) THEN 'no_metrics'
END
