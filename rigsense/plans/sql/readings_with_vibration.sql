-- Each log reading with the latest vibration measured in the minute before it.
WITH log_rows AS (@log_rows@), vib_rows AS (@vib_rows@),
     l AS (SELECT * FROM log_rows WHERE equipment_id IS NOT NULL AND event_time IS NOT NULL),
     v AS (SELECT equipment_id, event_time, avg(vibration_hz) AS hz FROM vib_rows
           WHERE vibration_hz IS NOT NULL AND equipment_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL)
SELECT l.event_time, l.equipment_id, engine_temp, hydraulic_psi, rpm,
       CASE WHEN v.event_time >= l.event_time - INTERVAL 60 SECOND THEN v.event_time END AS vibration_time,
       CASE WHEN v.event_time >= l.event_time - INTERVAL 60 SECOND THEN hz END AS vibration_hz
FROM l ASOF LEFT JOIN v ON l.equipment_id = v.equipment_id AND l.event_time >= v.event_time
