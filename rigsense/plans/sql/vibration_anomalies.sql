-- Filled hourly vibration scored against each id's own history.
WITH @feature_ctes@,
     b AS (SELECT equipment_id, window_start, avg_vib,
                  avg(avg_vib) OVER (PARTITION BY equipment_id) AS m,
                  stddev_samp(avg_vib) OVER (PARTITION BY equipment_id) AS s
           FROM features)
SELECT equipment_id, window_start, avg_vib,
       CASE WHEN s > 0 THEN abs(avg_vib - m) / s END AS z_score_vib,
       (CASE WHEN s > 0 THEN abs(avg_vib - m) / s END) > 2.0 AS is_vib_anomaly
FROM b
