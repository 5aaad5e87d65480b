-- Occurrences of rows that only one version of the feature table has.
WITH @feature_ctes@, s AS (@source_features@),
     old AS (SELECT * FROM feature_target WHERE equipment_id IS NOT NULL),
     new AS (SELECT * FROM (@merged_target@) WHERE equipment_id IS NOT NULL),
     removed AS (SELECT * FROM old EXCEPT ALL SELECT * FROM new),
     added AS (SELECT * FROM new EXCEPT ALL SELECT * FROM old)
SELECT CASE WHEN EXISTS (SELECT 1 FROM new n WHERE n.equipment_id = r.equipment_id AND n.time_window = r.time_window)
            THEN 'update_before' ELSE 'delete' END AS change, r.* FROM removed r
UNION ALL
SELECT CASE WHEN EXISTS (SELECT 1 FROM old o WHERE o.equipment_id = a.equipment_id AND o.time_window = a.time_window)
            THEN 'update_after' ELSE 'insert' END, a.* FROM added a
