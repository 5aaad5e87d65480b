-- Values supplied by the fill and values still null, per id and column.
WITH log_rows AS (@log_rows@), vib_rows AS (@vib_rows@), aligned AS (@aligned(hour)@),
     filled AS (@filled@),
     pairs AS (
       SELECT a.equipment_id, a.avg_temp AS t0, f.avg_temp AS t1, a.avg_psi AS p0, f.avg_psi AS p1,
              a.avg_rpm AS r0, f.avg_rpm AS r1, a.avg_vib AS v0, f.avg_vib AS v1
       FROM aligned a JOIN filled f
         ON a.equipment_id = f.equipment_id AND a.window_start = f.window_start
     )
SELECT equipment_id, column_name, count(*) AS hours,
       count(*) FILTER (WHERE before IS NULL AND after IS NOT NULL) AS filled,
       count(*) FILTER (WHERE after IS NULL) AS still_null
FROM (
  SELECT equipment_id, 'avg_temp' AS column_name, t0 AS before, t1 AS after FROM pairs
  UNION ALL SELECT equipment_id, 'avg_psi', p0, p1 FROM pairs
  UNION ALL SELECT equipment_id, 'avg_rpm', r0, r1 FROM pairs
  UNION ALL SELECT equipment_id, 'avg_vib', v0, v1 FROM pairs
)
GROUP BY 1, 2
