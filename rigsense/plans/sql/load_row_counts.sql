-- Rows staged and rows in the target after the merge.
WITH @feature_ctes@, s AS (@source_features@), merged AS (@merged_target@)
SELECT (SELECT count(*) FROM s) AS staged_rows, (SELECT count(*) FROM merged) AS target_rows
