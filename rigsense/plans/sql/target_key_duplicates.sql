-- Keys of feature_target held by several rows; all null-id rows as one row.
WITH k AS (SELECT equipment_id,
                  CASE WHEN equipment_id IS NOT NULL THEN time_window.start END AS window_start,
                  avg_temp, avg_psi, avg_rpm, avg_vib, z_score_temp, is_temp_anomaly
           FROM feature_target),
     g AS (SELECT equipment_id, window_start, count(*) AS rows,
                  count(DISTINCT (avg_temp, avg_psi, avg_rpm, avg_vib, z_score_temp, is_temp_anomaly))
                    AS distinct_values
           FROM k GROUP BY 1, 2)
SELECT * FROM g WHERE rows > 1 OR equipment_id IS NULL
