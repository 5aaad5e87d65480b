-- Flagged hours that a failure followed, and failures that a flagged hour preceded.
WITH @feature_ctes@, hours AS (@scored_hours@), failures AS (@failures@),
     scores AS (
       SELECT 'temp' AS metric, equipment_id, window_start, window_end, z_score_temp AS z FROM hours
       WHERE z_score_temp IS NOT NULL
       UNION ALL SELECT 'vib', equipment_id, window_start, window_end, z_score_vib FROM hours
       WHERE z_score_vib IS NOT NULL),
     pairs AS (
       SELECT s.*, f.event_no FROM scores s JOIN failures f ON s.equipment_id = f.equipment_id
        AND s.window_end <= f.opened_at AND s.window_start >= f.opened_at - INTERVAL 72 HOUR),
     choices AS (SELECT * FROM (VALUES ('temp'), ('vib')) m(metric),
                               (VALUES (1.5::DOUBLE), (2.0), (2.5), (3.0)) t(threshold)),
     counts AS (
       SELECT metric, threshold,
              (SELECT count(*) FROM scores s WHERE s.metric = c.metric AND z > threshold) AS flagged_hours,
              (SELECT count(DISTINCT (equipment_id, window_start)) FROM pairs p
               WHERE p.metric = c.metric AND z > threshold) AS followed,
              (SELECT count(DISTINCT event_no) FROM pairs p WHERE p.metric = c.metric) AS failures,
              (SELECT count(DISTINCT event_no) FROM pairs p WHERE p.metric = c.metric AND z > threshold) AS warned
       FROM choices c)
SELECT *, followed / nullif(flagged_hours, 0) AS "precision", warned / nullif(failures, 0) AS recall
FROM counts
