-- feature_target rows next to the recomputed features of the same id-hour.
WITH @feature_ctes@
SELECT t.equipment_id, t.time_window.start AS window_start, t.avg_temp AS old_temp,
       f.avg_temp AS new_temp, f.avg_temp - t.avg_temp AS temp_diff,
       t.is_temp_anomaly IS DISTINCT FROM f.is_temp_anomaly AS flag_changed
FROM feature_target t
JOIN features f ON t.equipment_id = f.equipment_id AND t.time_window.start = f.window_start
