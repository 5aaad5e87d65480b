-- The ten highest temperature scores per id, earlier hour first on ties.
WITH @feature_ctes@,
     r AS (SELECT equipment_id, CAST(row_number() OVER (PARTITION BY equipment_id
                  ORDER BY z_score_temp DESC, window_start) AS INTEGER) AS rank,
                  window_start, avg_temp, z_score_temp
           FROM features WHERE z_score_temp IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
