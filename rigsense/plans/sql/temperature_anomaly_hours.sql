-- Feature rows of non-null ids scoring above 2.0, with the id's mean.
WITH @feature_ctes@,
     b AS (SELECT equipment_id, window_start, avg_temp,
                  avg(avg_temp) OVER (PARTITION BY equipment_id) AS mean_temp, z_score_temp
           FROM features)
SELECT * FROM b WHERE z_score_temp > 2.0
