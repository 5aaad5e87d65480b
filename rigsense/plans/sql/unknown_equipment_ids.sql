-- Ids in either feed that the registry does not know exactly.
WITH ids AS (SELECT equipment_id, 1 AS is_log FROM sensor_logs WHERE equipment_id IS NOT NULL
             UNION ALL
             SELECT equipment_id, 0 FROM vibration_readings WHERE equipment_id IS NOT NULL),
     c AS (SELECT equipment_id, CAST(sum(is_log) AS BIGINT) AS log_rows,
                  CAST(sum(1 - is_log) AS BIGINT) AS vibration_rows
           FROM ids GROUP BY 1)
SELECT c.equipment_id, c.log_rows, c.vibration_rows, e2.equipment_id AS canonical
FROM c
LEFT JOIN equipment e2 ON upper(trim(c.equipment_id)) = e2.equipment_id
WHERE c.equipment_id NOT IN (SELECT equipment_id FROM equipment)
