-- feature_target merged with the whole-history features of ids that got
-- files landed on or after 2026-06-21.
WITH touched AS (SELECT equipment_id FROM sensor_logs WHERE file_date >= '2026-06-21' AND equipment_id IS NOT NULL
                 UNION SELECT equipment_id FROM vibration_readings WHERE file_date >= '2026-06-21' AND equipment_id IS NOT NULL),
     @feature_ctes@,
     s AS (SELECT equipment_id, {'start': window_start, 'end': window_end} AS time_window,
                  avg_temp, avg_psi, avg_rpm, avg_vib, z_score_temp, is_temp_anomaly
           FROM features WHERE equipment_id IN (SELECT equipment_id FROM touched))
@merged_target@
