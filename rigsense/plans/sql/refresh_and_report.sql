-- Weekly trend per machine over the feature table as the refresh leaves it.
WITH @feature_ctes@, s AS (@source_features@), target AS (@merged_target@),
     weeks AS (
       SELECT equipment_id, CAST(date_trunc('week', CAST(time_window.start AS TIMESTAMP)) AS DATE) AS week_start,
              count(DISTINCT time_window.start) AS hours,
              count(DISTINCT time_window.start) FILTER (is_temp_anomaly) AS flagged_hours,
              avg(avg_temp) FILTER (NOT isnan(avg_temp)) AS mean_temp, avg(avg_psi) FILTER (NOT isnan(avg_psi)) AS mean_psi,
              avg(avg_rpm) FILTER (NOT isnan(avg_rpm)) AS mean_rpm, avg(avg_vib) FILTER (NOT isnan(avg_vib)) AS mean_vib
       FROM target WHERE equipment_id IS NOT NULL GROUP BY 1, 2)
SELECT *, lag(mean_temp) OVER (PARTITION BY equipment_id ORDER BY week_start) AS previous_temp FROM weeks
