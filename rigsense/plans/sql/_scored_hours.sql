-- Feature hours with scores and flags of temperature and vibration.  Needs features.
SELECT *, z_score_vib > 2.0 AS is_vib_anomaly
FROM (SELECT equipment_id, window_start, window_end, z_score_temp, is_temp_anomaly,
             CASE WHEN stddev_samp(avg_vib) OVER m > 0 AND min(avg_vib) OVER m < max(avg_vib) OVER m
                  THEN abs(avg_vib - avg(avg_vib) OVER m) / stddev_samp(avg_vib) OVER m END AS z_score_vib
      FROM features WINDOW m AS (PARTITION BY equipment_id))
