-- Flagged hours per site, equipment type and UTC day for registered ids.
WITH @feature_ctes@
SELECT e.site_id, s.site_name, e.equipment_type, CAST(f.window_start AS DATE) AS day,
       count(DISTINCT f.equipment_id) AS machines, count(*) AS hours,
       count(*) FILTER (WHERE f.is_temp_anomaly) AS anomaly_hours
FROM features f
JOIN equipment e ON f.equipment_id = e.equipment_id
LEFT JOIN sites s ON e.site_id = s.site_id
GROUP BY 1, 2, 3, 4
