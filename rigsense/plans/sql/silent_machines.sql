-- In-service registry machines with no reading in the 3 days before the
-- latest event time (times from 2030 on excluded), with their last reading.
WITH log_rows AS (@log_rows@), vib_rows AS (@vib_rows@),
     times AS (SELECT equipment_id, event_time FROM log_rows
               WHERE equipment_id IS NOT NULL AND event_time IS NOT NULL
               UNION ALL
               SELECT equipment_id, event_time FROM vib_rows
               WHERE equipment_id IS NOT NULL AND event_time IS NOT NULL),
     ref AS (SELECT max(event_time) AS t FROM times WHERE event_time < TIMESTAMP '2030-01-01'),
     last AS (SELECT equipment_id, max(event_time) AS last_seen,
                     count(*) FILTER (WHERE event_time >= (SELECT t FROM ref) - INTERVAL 3 day
                                        AND event_time <= (SELECT t FROM ref)) AS recent
              FROM times GROUP BY 1)
SELECT e.equipment_id, e.equipment_type, e.site_id, l.last_seen
FROM equipment e LEFT JOIN last l ON e.equipment_id = l.equipment_id
WHERE e.decommissioned_on IS NULL AND coalesce(l.recent, 0) = 0
