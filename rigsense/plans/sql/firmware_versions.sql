-- Firmware and protocol per id as reported, with rows and parsed time range.
WITH l AS (SELECT equipment_id, metadata.firmware AS firmware, metadata.protocol AS protocol,
                  @event_time("timestamp")@ AS event_time
           FROM sensor_logs WHERE equipment_id IS NOT NULL)
SELECT equipment_id, firmware, protocol, count(*) AS rows, min(event_time) AS first_seen,
       max(event_time) AS last_seen
FROM l GROUP BY 1, 2, 3
