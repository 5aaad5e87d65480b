-- What the feature merge does, in one row.
WITH @feature_ctes@, s AS (@source_features@),
     tk AS (SELECT t.*, EXISTS (SELECT 1 FROM s WHERE s.equipment_id = t.equipment_id
                                 AND s.time_window.start = t.time_window.start) AS matched
            FROM feature_target t),
     c AS (
       SELECT count(*) FILTER (WHERE NOT matched) AS kept,
              count(*) FILTER (WHERE matched) AS updated,
              count(*) FILTER (WHERE matched AND avg_temp IS NOT NULL AND
                               (SELECT s.avg_temp FROM s WHERE s.equipment_id = tk.equipment_id
                                AND s.time_window.start = tk.time_window.start) IS NULL) AS temp_nulled
       FROM tk),
     ins AS (SELECT count(*) AS inserted FROM s
             WHERE s.equipment_id IS NULL
                OR NOT EXISTS (SELECT 1 FROM feature_target t WHERE t.equipment_id = s.equipment_id
                               AND t.time_window.start = s.time_window.start))
SELECT kept, updated, inserted, kept + updated + inserted AS result_rows, temp_nulled
FROM c, ins
