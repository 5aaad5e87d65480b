-- The eight-column feature table from all raw rows.  Needs feature_ctes.
SELECT equipment_id, {'start': window_start, 'end': window_end} AS time_window,
       avg_temp, avg_psi, avg_rpm, avg_vib, z_score_temp, is_temp_anomaly
FROM features
UNION ALL
SELECT equipment_id, {'start': window_start, 'end': window_end},
       avg_temp, avg_psi, avg_rpm, avg_vib, CAST(NULL AS DOUBLE), CAST(NULL AS BOOLEAN)
FROM aligned WHERE equipment_id IS NULL
