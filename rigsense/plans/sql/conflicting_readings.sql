-- Machine-seconds holding at least two distinct reading triples.
WITH r AS (SELECT equipment_id, @event_time("timestamp")@ AS event_time,
                  metrics.engine_temp_c AS t, metrics.hydraulic_psi AS p, metrics.rpm AS m
           FROM sensor_logs),
     g AS (SELECT equipment_id, event_time, t, p, m, count(*) AS n FROM r
           WHERE equipment_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL)
SELECT equipment_id, event_time, CAST(sum(n) AS BIGINT) AS rows, count(*) AS variants
FROM g GROUP BY 1, 2 HAVING count(*) >= 2
