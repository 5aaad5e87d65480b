-- Share of missing readings per id, UTC day and metric.
WITH log_rows AS (@log_rows@), vib_rows AS (@vib_rows@),
     l AS (SELECT * FROM log_rows WHERE equipment_id IS NOT NULL AND event_time IS NOT NULL),
     v AS (SELECT * FROM vib_rows WHERE equipment_id IS NOT NULL AND event_time IS NOT NULL),
     c AS (
       SELECT equipment_id, CAST(event_time AS DATE) AS day, 'engine_temp_c' AS metric,
              count(*) AS rows, count(*) FILTER (WHERE engine_temp IS NULL) AS missing FROM l GROUP BY 1, 2
       UNION ALL
       SELECT equipment_id, CAST(event_time AS DATE), 'hydraulic_psi', count(*),
              count(*) FILTER (WHERE hydraulic_psi IS NULL) FROM l GROUP BY 1, 2
       UNION ALL
       SELECT equipment_id, CAST(event_time AS DATE), 'rpm', count(*),
              count(*) FILTER (WHERE rpm IS NULL) FROM l GROUP BY 1, 2
       UNION ALL
       SELECT equipment_id, CAST(event_time AS DATE), 'vibration_hz', count(*),
              count(*) FILTER (WHERE vibration_hz IS NULL) FROM v GROUP BY 1, 2)
SELECT equipment_id, day, metric, rows, missing, missing / rows AS null_share FROM c
