-- Log sessions per id, split where the gap to the previous reading exceeds
-- ten minutes.
WITH log_rows AS (@log_rows@),
     r AS (SELECT equipment_id, event_time, engine_temp,
                  CASE WHEN lag(event_time) OVER w IS NULL
                         OR event_time - lag(event_time) OVER w > INTERVAL 10 minute
                       THEN 1 ELSE 0 END AS starts
           FROM log_rows WHERE equipment_id IS NOT NULL AND event_time IS NOT NULL
           WINDOW w AS (PARTITION BY equipment_id ORDER BY event_time)),
     s AS (SELECT *, sum(starts) OVER (PARTITION BY equipment_id ORDER BY event_time, starts DESC
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
           FROM r)
SELECT equipment_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS readings, avg(engine_temp) AS mean_temp
FROM s GROUP BY equipment_id, session_no
