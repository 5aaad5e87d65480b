-- Hourly rollups of both feeds, full outer joined on id and hour, unfilled.
WITH log_rows AS (@log_rows@), vib_rows AS (@vib_rows@), aligned AS (@aligned(hour)@)
SELECT equipment_id, window_start, avg_temp, avg_psi, avg_rpm, avg_vib FROM aligned
