-- Failures, downtime and running hours per site and UTC week.  A machine's
-- time is cut at each opening, closing and Monday; a piece is down when any order covers it.
WITH @feature_ctes@, s AS (@source_features@), target AS (@merged_target@), all_failures AS (@failures@),
     last AS (SELECT CAST(max(greatest(opened_at, coalesce(closed_at, opened_at))) AS TIMESTAMP) AS t
              FROM maintenance_events),
     failures AS (SELECT f.* EXCLUDE (closed_at), e.site_id, coalesce(closed_at, last.t) AS closed_at
                  FROM all_failures f JOIN equipment e USING (equipment_id), last),
     mondays AS (SELECT unnest(generate_series((SELECT date_trunc('week', min(opened_at)) FROM failures)::TIMESTAMP,
                                               (SELECT max(closed_at) FROM failures), INTERVAL 7 DAY)) AS t),
     cuts AS (SELECT equipment_id, site_id, opened_at AS t FROM failures
              UNION SELECT equipment_id, site_id, closed_at FROM failures
              UNION SELECT equipment_id, site_id, mondays.t FROM failures, mondays),
     stretches AS (SELECT *, lead(t) OVER (PARTITION BY equipment_id ORDER BY t) AS until FROM cuts),
     down AS (SELECT * FROM stretches c WHERE EXISTS (
                SELECT 1 FROM failures f WHERE f.equipment_id = c.equipment_id
                 AND f.opened_at <= c.t AND f.closed_at >= c.until AND c.until > c.t)),
     facts AS (
       SELECT site_id, opened_at AS t, 1 AS failures, NULL AS machine, 0 AS hours, 0 AS running FROM failures
       UNION ALL SELECT site_id, t, 0, equipment_id, epoch(until - t) / 3600, 0 FROM down
       UNION ALL SELECT e.site_id, r.t, 0, NULL, 0, 1
       FROM (SELECT DISTINCT equipment_id, CAST(time_window.start AS TIMESTAMP) AS t FROM target) r
       JOIN equipment e USING (equipment_id))
SELECT site_id, CAST(date_trunc('week', t) AS DATE) AS week_start, CAST(sum(failures) AS BIGINT) AS failures,
       count(DISTINCT machine) AS machines_down, CAST(sum(hours) AS DOUBLE) AS down_hours,
       CAST(sum(running) AS BIGINT) AS running_hours
FROM facts GROUP BY 1, 2
