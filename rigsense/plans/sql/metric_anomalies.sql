-- Z-scores and flags of all four filled hourly metrics, one row per metric.
WITH @feature_ctes@,
     long AS (
       SELECT equipment_id, window_start, 'temp' AS metric, avg_temp AS value FROM features
       UNION ALL SELECT equipment_id, window_start, 'psi', avg_psi FROM features
       UNION ALL SELECT equipment_id, window_start, 'rpm', avg_rpm FROM features
       UNION ALL SELECT equipment_id, window_start, 'vib', avg_vib FROM features
     ),
     b AS (SELECT *, avg(value) OVER (PARTITION BY equipment_id, metric) AS m,
                     stddev_samp(value) OVER (PARTITION BY equipment_id, metric) AS s
           FROM long)
SELECT equipment_id, window_start, metric, value,
       CASE WHEN s > 0 THEN abs(value - m) / s END AS z_score,
       (CASE WHEN s > 0 THEN abs(value - m) / s END) > 2.0 AS is_anomaly
FROM b
