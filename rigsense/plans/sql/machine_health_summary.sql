-- Hours, flags, stuck sensors, late and quarantined rows per machine in the last seven dates.
WITH @feature_ctes@, hours AS (@scored_hours@), r AS (@long_readings@),
     landed AS (SELECT equipment_id, CAST(event_time AS DATE) AS day, file_date FROM log_rows
                UNION ALL SELECT equipment_id, CAST(event_time AS DATE), file_date FROM vib_rows),
     last AS (SELECT max(day) AS day FROM landed WHERE day <= file_date),
     stuck AS (SELECT DISTINCT equipment_id, window_start FROM (
                 SELECT equipment_id, date_trunc('hour', event_time) AS window_start FROM r
                 GROUP BY equipment_id, date_trunc('hour', event_time), metric
                 HAVING count(*) >= 10 AND min(value) = max(value))),
     set_aside AS (SELECT equipment_id, TRY_CAST(file_date AS DATE) AS day FROM (@quarantined_logs@)
                   UNION ALL SELECT equipment_id, TRY_CAST(file_date AS DATE) FROM (@quarantined_vibration@)),
     facts AS (
       SELECT equipment_id, CAST(window_start AS DATE) AS day, 1 AS h, coalesce(is_temp_anomaly, FALSE)::INT AS t,
              coalesce(is_vib_anomaly, FALSE)::INT AS v, (s.equipment_id IS NOT NULL)::INT AS s, 0 AS l, 0 AS q
       FROM hours LEFT JOIN stuck s USING (equipment_id, window_start)
       UNION ALL SELECT equipment_id, day, 0, 0, 0, 0, 1, 0 FROM landed WHERE file_date > day
       UNION ALL SELECT equipment_id, day, 0, 0, 0, 0, 0, 1 FROM set_aside)
SELECT equipment_id, CAST(sum(h) AS BIGINT) AS hours, CAST(sum(t) AS BIGINT) AS temp_flags,
       CAST(sum(v) AS BIGINT) AS vib_flags, sum(s) / nullif(sum(h), 0) AS stuck_share,
       CAST(sum(l) AS BIGINT) AS late_rows, CAST(sum(q) AS BIGINT) AS quarantined_rows
FROM facts, last
WHERE trim(equipment_id) <> '' AND facts.day BETWEEN last.day - 6 AND last.day
GROUP BY 1
