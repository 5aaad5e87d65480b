-- Aligned hours of non-null ids with each mean carried forward.
WITH log_rows AS (@log_rows@), vib_rows AS (@vib_rows@), aligned AS (@aligned(hour)@),
     filled AS (@filled@)
SELECT equipment_id, window_start, avg_temp, avg_psi, avg_rpm, avg_vib FROM filled
