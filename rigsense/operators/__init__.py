"""``DataFrame -> DataFrame`` operators built from Spark's own functions."""

from rigsense.operators.align import align_feeds
from rigsense.operators.anomaly import baseline_table, entity_baseline, score_against_baseline
from rigsense.operators.features import (aligned_hours, build_features, fill_hours,
                                         flatten_feature_table, to_feature_table)
from rigsense.operators.fill import forward_fill
from rigsense.operators.reshape import flatten_fields, nest_fields
from rigsense.operators.rollup import (duration_seconds, feed_rollup, log_rollup, rollup_means,
                                       vibration_rollup, with_bucket)

__all__ = [
    "align_feeds", "aligned_hours", "baseline_table",
    "build_features", "duration_seconds", "entity_baseline", "feed_rollup",
    "fill_hours", "flatten_feature_table", "flatten_fields", "forward_fill", "log_rollup",
    "nest_fields",
    "rollup_means", "score_against_baseline", "to_feature_table",
    "vibration_rollup", "with_bucket",
]
