-- Latest event time per id and each metric at its latest usable reading
-- (ties on the same second resolved to the largest value).
WITH log_rows AS (@log_rows@), vib_rows AS (@vib_rows@),
     r AS (SELECT equipment_id, event_time, engine_temp AS engine_temp_c, hydraulic_psi, rpm,
                  CAST(NULL AS DOUBLE) AS vibration_hz FROM log_rows
           UNION ALL
           SELECT equipment_id, event_time, NULL, NULL, NULL, vibration_hz FROM vib_rows)
SELECT equipment_id, max(event_time) AS last_seen,
       max({'t': event_time, 'v': engine_temp_c}) FILTER (WHERE engine_temp_c IS NOT NULL).v AS engine_temp_c,
       max({'t': event_time, 'v': hydraulic_psi}) FILTER (WHERE hydraulic_psi IS NOT NULL).v AS hydraulic_psi,
       max({'t': event_time, 'v': rpm}) FILTER (WHERE rpm IS NOT NULL).v AS rpm,
       max({'t': event_time, 'v': vibration_hz}) FILTER (WHERE vibration_hz IS NOT NULL).v AS vibration_hz
FROM r WHERE equipment_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1
