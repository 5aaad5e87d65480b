-- Typed vibration layer: one row per raw vibration row; the value counts only
-- when its text is a plain decimal.
SELECT
  @event_time("timestamp")@ AS event_time,
  equipment_id,
  CASE WHEN regexp_full_match(vibration_hz, '-?\d+(\.\d+)?') THEN CAST(vibration_hz AS DOUBLE) END
    AS vibration_hz,
  TRY_CAST(file_date AS DATE) AS file_date
FROM vibration_readings
