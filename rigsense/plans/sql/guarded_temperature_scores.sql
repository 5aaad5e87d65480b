-- Temperature scores that are null when the id's deviation is at most 1e-9.
WITH @feature_ctes@,
     b AS (SELECT equipment_id, window_start, avg_temp,
                  avg(avg_temp) OVER (PARTITION BY equipment_id) AS m,
                  stddev_samp(avg_temp) OVER (PARTITION BY equipment_id) AS s
           FROM features)
SELECT equipment_id, window_start, avg_temp,
       CASE WHEN s > 1e-9 THEN abs(avg_temp - m) / s END AS z_score_temp,
       (CASE WHEN s > 1e-9 THEN abs(avg_temp - m) / s END) > 2.0 AS is_temp_anomaly
FROM b
