-- The staging table after a reload: exactly the recomputed features.
WITH @feature_ctes@
@source_features@
