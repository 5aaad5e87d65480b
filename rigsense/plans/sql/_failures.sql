-- Workshop orders with a failure code, with naive UTC times.
SELECT event_no, equipment_id, CAST(opened_at AS TIMESTAMP) AS opened_at,
       CAST(closed_at AS TIMESTAMP) AS closed_at, failure_code
FROM maintenance_events WHERE failure_code IS NOT NULL
