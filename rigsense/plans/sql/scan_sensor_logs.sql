-- Typed log layer, one row per raw row.
WITH log_rows AS (@log_rows@)
SELECT event_time, equipment_id, engine_temp, hydraulic_psi, rpm, file_date FROM log_rows
