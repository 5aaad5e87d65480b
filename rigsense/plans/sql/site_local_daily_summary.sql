-- Per site and local calendar day (UTC plus the site's offset): machines,
-- feature hours and flagged hours of registered machines.
WITH @feature_ctes@
SELECT e.site_id, s.site_name,
       CAST(f.window_start + to_minutes(s.utc_offset_minutes) AS DATE) AS local_day,
       count(DISTINCT f.equipment_id) AS machines, count(*) AS hours,
       count(*) FILTER (WHERE f.is_temp_anomaly) AS anomaly_hours
FROM features f
JOIN equipment e ON f.equipment_id = e.equipment_id
JOIN sites s ON e.site_id = s.site_id
GROUP BY 1, 2, 3
