-- Runs of consecutive flagged hours per id.
WITH @feature_ctes@,
     f AS (SELECT *, CAST(epoch(window_start) / 3600 AS BIGINT)
                     - row_number() OVER (PARTITION BY equipment_id ORDER BY window_start) AS island
           FROM features WHERE is_temp_anomaly)
SELECT equipment_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
       count(*) AS hours, max(z_score_temp) AS max_z
FROM f GROUP BY equipment_id, island
