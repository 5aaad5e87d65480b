-- The published target after a daily refresh.
WITH @feature_ctes@, s AS (@source_features@)
@merged_target@
