-- Each failure with the flagged hours of the 72 hours before it.
WITH @feature_ctes@, hours AS (@scored_hours@), failures AS (@failures@),
     seen AS (
       SELECT f.event_no, f.equipment_id, f.opened_at, f.failure_code, count(h.window_start) AS hours_seen,
              min(h.window_start) FILTER (WHERE h.is_temp_anomaly) AS first_temp_flag,
              min(h.window_start) FILTER (WHERE h.is_vib_anomaly) AS first_vib_flag
       FROM failures f LEFT JOIN hours h ON h.equipment_id = f.equipment_id
        AND h.window_end <= f.opened_at AND h.window_start >= f.opened_at - INTERVAL 72 HOUR
       GROUP BY ALL)
SELECT *, epoch(opened_at - least(first_temp_flag, first_vib_flag) - INTERVAL 1 HOUR) / 3600 AS lead_hours
FROM seen
