-- Quarantined log rows with their first failing reason.
SELECT "timestamp", equipment_id, file_date, reason
FROM (SELECT *, @log_reason@ AS reason FROM sensor_logs)
WHERE reason IS NOT NULL
