-- The feature job with UTC-day buckets, non-null ids.
WITH log_rows AS (@log_rows@), vib_rows AS (@vib_rows@), aligned AS (@aligned(day)@),
     filled AS (@filled@), features AS (@features@)
SELECT equipment_id, window_start, avg_temp, avg_psi, avg_rpm, avg_vib, z_score_temp,
       is_temp_anomaly
FROM features
