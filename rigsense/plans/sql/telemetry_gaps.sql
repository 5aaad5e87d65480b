-- Runs of unreported hours strictly between two reported hours of an id.
WITH log_rows AS (@log_rows@), vib_rows AS (@vib_rows@),
     h AS (SELECT DISTINCT equipment_id, date_trunc('hour', event_time) AS ws FROM log_rows
           WHERE equipment_id IS NOT NULL AND event_time IS NOT NULL
           UNION
           SELECT DISTINCT equipment_id, date_trunc('hour', event_time) FROM vib_rows
           WHERE equipment_id IS NOT NULL AND event_time IS NOT NULL),
     n AS (SELECT equipment_id, ws, lead(ws) OVER (PARTITION BY equipment_id ORDER BY ws) AS nxt FROM h)
SELECT equipment_id, ws + INTERVAL 1 hour AS gap_start, nxt AS gap_end,
       CAST((epoch(nxt) - epoch(ws)) / 3600 - 1 AS BIGINT) AS missing_hours
FROM n WHERE nxt IS NOT NULL AND nxt > ws + INTERVAL 1 hour
