-- feature_target after merging the recomputed features.
WITH @feature_ctes@, s AS (@source_features@)
@merged_target@
