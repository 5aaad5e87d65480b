-- Log rows with a parsed time as they read back after landing as JSON Lines
-- by UTC event date.
WITH r AS (SELECT *, @event_time("timestamp")@ AS t FROM sensor_logs)
SELECT strftime(t, '%Y-%m-%dT%H:%M:%SZ') AS "timestamp", equipment_id,
       metadata.firmware AS firmware, metadata.protocol AS protocol,
       CASE WHEN isnan(metrics.engine_temp_c) THEN NULL ELSE metrics.engine_temp_c END AS engine_temp_c,
       CASE WHEN isnan(metrics.hydraulic_psi) THEN NULL ELSE metrics.hydraulic_psi END AS hydraulic_psi,
       CASE WHEN isnan(metrics.rpm) THEN NULL ELSE metrics.rpm END AS rpm,
       CAST(t AS DATE) AS date
FROM r WHERE t IS NOT NULL
