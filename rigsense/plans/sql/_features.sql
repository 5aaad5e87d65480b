-- Flat feature rows of non-null ids: filled means, temperature z-score over
-- the id's filled history (sample deviation), flag z > 2.0.  Needs filled.
WITH b AS (
  SELECT *, avg(avg_temp) OVER (PARTITION BY equipment_id) AS m,
            stddev_samp(avg_temp) OVER (PARTITION BY equipment_id) AS s
  FROM filled
)
SELECT equipment_id, window_start, window_end, avg_temp, avg_psi, avg_rpm, avg_vib,
       CASE WHEN s > 0 THEN abs(avg_temp - m) / s END AS z_score_temp,
       (CASE WHEN s > 0 THEN abs(avg_temp - m) / s END) > 2.0 AS is_temp_anomaly
FROM b
