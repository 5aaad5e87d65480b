-- Runs of consecutive flagged vibration hours per id.
WITH @feature_ctes@,
     b AS (SELECT equipment_id, window_start, avg_vib,
                  avg(avg_vib) OVER (PARTITION BY equipment_id) AS m,
                  stddev_samp(avg_vib) OVER (PARTITION BY equipment_id) AS s
           FROM features),
     z AS (SELECT *, CASE WHEN s > 0 THEN abs(avg_vib - m) / s END AS zv FROM b),
     f AS (SELECT *, CAST(epoch(window_start) / 3600 AS BIGINT)
                     - row_number() OVER (PARTITION BY equipment_id ORDER BY window_start) AS island
           FROM z WHERE zv > 2.0)
SELECT equipment_id, min(window_start) AS episode_start,
       max(window_start) + INTERVAL 1 hour AS episode_end, count(*) AS hours, max(zv) AS max_z
FROM f GROUP BY equipment_id, island
