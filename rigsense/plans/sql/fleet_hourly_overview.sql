-- Per UTC hour: machines, mean filled temperature, flagged machines.
WITH @feature_ctes@
SELECT window_start, count(DISTINCT equipment_id) AS machines, avg(avg_temp) AS mean_temp,
       count(*) FILTER (WHERE is_temp_anomaly) AS anomalies
FROM features GROUP BY 1
