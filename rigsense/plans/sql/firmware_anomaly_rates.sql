-- Per firmware and protocol: machines, machine-hours that reported it,
-- scored and flagged hours among them, and the flag rate.
WITH @feature_ctes@,
     v AS (SELECT DISTINCT equipment_id, date_trunc('hour', @event_time("timestamp")@) AS window_start,
                  metadata.firmware AS firmware, metadata.protocol AS protocol
           FROM sensor_logs WHERE equipment_id IS NOT NULL),
     j AS (SELECT v.firmware, v.protocol, f.* FROM v
           JOIN features f ON v.equipment_id = f.equipment_id AND v.window_start = f.window_start)
SELECT firmware, protocol, count(DISTINCT equipment_id) AS machines, count(*) AS hours,
       count(z_score_temp) AS scored_hours,
       count(*) FILTER (WHERE is_temp_anomaly) AS anomaly_hours,
       CASE WHEN count(z_score_temp) > 0
            THEN count(*) FILTER (WHERE is_temp_anomaly) / count(z_score_temp) END AS anomaly_rate
FROM j GROUP BY 1, 2
