-- Typed vibration layer, one row per raw row.
WITH vib_rows AS (@vib_rows@)
SELECT event_time, equipment_id, vibration_hz, file_date FROM vib_rows
