-- feature_target after merging source S (a CTE named s with the eight
-- columns): matched rows take S's six values, unmatched rows of both sides
-- stay or are added; null ids never match.
SELECT t.equipment_id, t.time_window,
       CASE WHEN s.equipment_id IS NOT NULL THEN s.avg_temp ELSE t.avg_temp END AS avg_temp,
       CASE WHEN s.equipment_id IS NOT NULL THEN s.avg_psi ELSE t.avg_psi END AS avg_psi,
       CASE WHEN s.equipment_id IS NOT NULL THEN s.avg_rpm ELSE t.avg_rpm END AS avg_rpm,
       CASE WHEN s.equipment_id IS NOT NULL THEN s.avg_vib ELSE t.avg_vib END AS avg_vib,
       CASE WHEN s.equipment_id IS NOT NULL THEN s.z_score_temp ELSE t.z_score_temp END AS z_score_temp,
       CASE WHEN s.equipment_id IS NOT NULL THEN s.is_temp_anomaly ELSE t.is_temp_anomaly END AS is_temp_anomaly
FROM feature_target t
LEFT JOIN s ON t.equipment_id = s.equipment_id AND t.time_window.start = s.time_window.start
UNION ALL
SELECT s.* FROM s
WHERE s.equipment_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM feature_target t
                  WHERE t.equipment_id = s.equipment_id AND t.time_window.start = s.time_window.start)
