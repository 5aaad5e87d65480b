-- Feature rows of non-null ids with registry and site fields.
WITH @feature_ctes@
SELECT f.equipment_id, f.window_start, e.equipment_type, e.model, e.site_id, s.region_code,
       f.avg_temp, f.avg_vib, f.z_score_temp, f.is_temp_anomaly
FROM features f
LEFT JOIN equipment e ON f.equipment_id = e.equipment_id
LEFT JOIN sites s ON e.site_id = s.site_id
