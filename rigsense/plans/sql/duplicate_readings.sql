-- Rows arriving more than once, identical in every field, per feed and id.
WITH l AS (SELECT equipment_id, count(*) AS n FROM sensor_logs
           GROUP BY "timestamp", equipment_id, metadata, metrics, file_date HAVING count(*) > 1),
     v AS (SELECT equipment_id, count(*) AS n FROM vibration_readings
           GROUP BY "timestamp", equipment_id, vibration_hz, file_date HAVING count(*) > 1)
SELECT 'log' AS feed, equipment_id, count(*) AS distinct_rows, CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM l GROUP BY 2
UNION ALL
SELECT 'vibration', equipment_id, count(*), CAST(sum(n - 1) AS BIGINT) FROM v GROUP BY 2
