-- Flagged recomputed hours that feature_target did not flag.
WITH @feature_ctes@,
     old AS (SELECT equipment_id, time_window.start AS window_start,
                    bool_or(coalesce(is_temp_anomaly, FALSE)) AS was_flagged
             FROM feature_target WHERE equipment_id IS NOT NULL GROUP BY 1, 2)
SELECT f.equipment_id, f.window_start, f.avg_temp, f.z_score_temp,
       CASE WHEN o.was_flagged IS NULL THEN 'absent' ELSE 'unflagged' END AS previously
FROM features f LEFT JOIN old o ON f.equipment_id = o.equipment_id AND f.window_start = o.window_start
WHERE f.is_temp_anomaly AND NOT coalesce(o.was_flagged, FALSE)
