-- Scores against hours in which no order of the machine was open.
WITH @feature_ctes@,
     h AS (SELECT *, EXISTS (SELECT 1 FROM maintenance_events e WHERE e.equipment_id = f.equipment_id
                             AND (e.closed_at IS NULL OR e.closed_at > e.opened_at) AND e.opened_at < f.window_end
                             AND (e.closed_at IS NULL OR e.closed_at > f.window_start)) AS under_repair
           FROM features f),
     n AS (SELECT equipment_id, window_start, under_repair, CASE WHEN NOT under_repair THEN avg_temp END AS t,
                  CASE WHEN NOT under_repair THEN avg_vib END AS v FROM h),
     z AS (SELECT *, CASE WHEN min(t) OVER m < max(t) OVER m THEN abs(t - avg(t) OVER m) / stddev_samp(t) OVER m END AS zt,
                     CASE WHEN min(v) OVER m < max(v) OVER m THEN abs(v - avg(v) OVER m) / stddev_samp(v) OVER m END AS zv
           FROM n WINDOW m AS (PARTITION BY equipment_id))
SELECT equipment_id, window_start, under_repair, zt AS z_score_temp, zt > 2.0 AS is_temp_anomaly,
       zv AS z_score_vib, zv > 2.0 AS is_vib_anomaly
FROM z
