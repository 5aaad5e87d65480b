-- Pearson correlation of filled hourly temperature and vibration per id.
WITH @feature_ctes@
SELECT equipment_id, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND stddev_pop(avg_temp) > 0 AND stddev_pop(avg_vib) > 0
            THEN corr(avg_temp, avg_vib) END AS corr
FROM features WHERE avg_temp IS NOT NULL AND avg_vib IS NOT NULL
GROUP BY 1
