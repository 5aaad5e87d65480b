-- Quarantined vibration rows with their first failing reason.
SELECT "timestamp", equipment_id, vibration_hz, file_date, reason
FROM (
  SELECT *,
    CASE
      WHEN equipment_id IS NULL OR trim(equipment_id) = '' THEN 'null_id'
      WHEN @event_time("timestamp")@ IS NULL THEN 'bad_time'
      WHEN @event_time("timestamp")@ < TIMESTAMP '2026-01-01'
        OR @event_time("timestamp")@ > CAST(TRY_CAST(file_date AS DATE) + 1 AS TIMESTAMP) THEN 'out_of_span'
      WHEN vibration_hz IS NOT NULL AND vibration_hz <> ''
        AND NOT regexp_full_match(vibration_hz, '-?\d+(\.\d+)?') THEN 'bad_value'
    END AS reason
  FROM vibration_readings)
WHERE reason IS NOT NULL
