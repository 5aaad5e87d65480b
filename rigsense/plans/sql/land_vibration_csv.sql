-- Vibration rows with a parsed time as they read back after landing as CSV
-- by UTC event date.
WITH vib_rows AS (@vib_rows@)
SELECT strftime(event_time, '%Y-%m-%dT%H:%M:%SZ') AS "timestamp", equipment_id, vibration_hz,
       CAST(event_time AS DATE) AS date
FROM vib_rows WHERE event_time IS NOT NULL
