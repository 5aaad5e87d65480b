-- Every level grouped by itself, for each week and for the whole history.
WITH @feature_ctes@,
     f AS (SELECT f.*, e.equipment_type, e.site_id, s.region_code, CAST(date_trunc('week', window_start) AS DATE) AS week
           FROM features f JOIN equipment e USING (equipment_id) LEFT JOIN sites s ON e.site_id = s.site_id),
     l AS (SELECT 'fleet' AS level, NULL AS name, * FROM f UNION ALL SELECT 'region', region_code, * FROM f
           UNION ALL SELECT 'site', site_id, * FROM f UNION ALL SELECT 'type', equipment_type, * FROM f
           UNION ALL SELECT 'machine', equipment_id, * FROM f)
SELECT level, name, week AS week_start, count(DISTINCT equipment_id) AS machines, count(*) AS hours,
       count(*) FILTER (WHERE is_temp_anomaly) AS flagged_hours, avg(avg_temp) AS mean_temp, avg(avg_vib) AS mean_vib
FROM l GROUP BY GROUPING SETS ((level, name, week), (level, name))
