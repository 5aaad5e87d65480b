-- Per id and UTC day: hours, filled temperature mean and max, vibration mean,
-- flagged hours.
WITH @feature_ctes@
SELECT equipment_id, CAST(window_start AS DATE) AS day, count(*) AS hours,
       avg(avg_temp) AS mean_temp, max(avg_temp) AS max_temp, avg(avg_vib) AS mean_vib,
       count(*) FILTER (WHERE is_temp_anomaly) AS anomaly_hours
FROM features GROUP BY 1, 2
