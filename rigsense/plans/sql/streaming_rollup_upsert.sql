-- Aligned hourly means of non-null ids, unfilled.
WITH log_rows AS (@log_rows@), vib_rows AS (@vib_rows@), aligned AS (@aligned(hour)@)
SELECT equipment_id, window_start, avg_temp, avg_psi, avg_rpm, avg_vib FROM aligned
WHERE equipment_id IS NOT NULL
