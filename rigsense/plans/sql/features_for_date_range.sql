-- Hourly features from rows landed 2026-06-08 to 2026-06-14 only.
WITH log_rows AS (SELECT * FROM (@log_rows@) WHERE file_date BETWEEN DATE '2026-06-08' AND DATE '2026-06-14'),
     vib_rows AS (SELECT * FROM (@vib_rows@) WHERE file_date BETWEEN DATE '2026-06-08' AND DATE '2026-06-14'),
     aligned AS (@aligned(hour)@), filled AS (@filled@), features AS (@features@)
SELECT equipment_id, window_start, window_end, avg_temp, avg_psi, avg_rpm, avg_vib,
       z_score_temp, is_temp_anomaly
FROM features
UNION ALL
SELECT equipment_id, window_start, window_end, avg_temp, avg_psi, avg_rpm, avg_vib,
       CAST(NULL AS DOUBLE), CAST(NULL AS BOOLEAN)
FROM aligned WHERE equipment_id IS NULL
