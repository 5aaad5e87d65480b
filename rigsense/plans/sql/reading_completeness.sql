-- Distinct event seconds per id and hour in each feed against the cadence.
WITH log_rows AS (@log_rows@), vib_rows AS (@vib_rows@),
     s AS (SELECT DISTINCT equipment_id, event_time, 1 AS is_log FROM log_rows
           WHERE equipment_id IS NOT NULL AND event_time IS NOT NULL
           UNION
           SELECT DISTINCT equipment_id, event_time, 0 FROM vib_rows
           WHERE equipment_id IS NOT NULL AND event_time IS NOT NULL),
     h AS (SELECT equipment_id, date_trunc('hour', event_time) AS window_start,
                  CAST(sum(is_log) AS BIGINT) AS log_seconds,
                  CAST(sum(1 - is_log) AS BIGINT) AS vib_seconds
           FROM s GROUP BY 1, 2)
SELECT *, log_seconds / 60 AS log_ratio, vib_seconds / 360 AS vib_ratio FROM h
