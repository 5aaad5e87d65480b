-- Hours, scored hours, flagged hours and flag rate per id.
WITH @feature_ctes@
SELECT equipment_id, count(*) AS hours, count(z_score_temp) AS scored_hours,
       count(*) FILTER (WHERE is_temp_anomaly) AS anomaly_hours,
       CASE WHEN count(z_score_temp) > 0
            THEN count(*) FILTER (WHERE is_temp_anomaly) / count(z_score_temp) END AS anomaly_rate
FROM features GROUP BY 1
