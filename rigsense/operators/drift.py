"""Slow drifts in series of scores, found by cumulative sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def slow_drifts(scores: DataFrame, keys: Sequence[str], time_col: str, score_col: str, slack: float = 0.5,
                limit: float = 8.0) -> DataFrame:
    """Stretches in which the scores of a series add up, although each may be small.

    A running score starts at 0 and at each row becomes the larger of 0 and itself
    plus the row's score minus ``slack`` (for drifts down, minus the score).  It equals
    the running sum minus the least running sum so far, so no row has to wait for the
    one before.  A drift is a longest stretch above 0 that exceeds ``limit``.  Rows
    without a score are left out.

    Returns ``keys``, direction (up, down), drift_start, detected_at (first row above
    the limit), drift_end, rows and peak_score."""
    both = scores.where(F.col(score_col).isNotNull()).select(*keys, F.col(time_col).alias("_t"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("direction"), (sign * F.col(score_col) - slack).alias("_step"))
        for name, sign in (("up", 1), ("down", -1))])))
    so_far = Window.partitionBy(*keys, "direction").orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = both.withColumn("_sum", F.sum("_step").over(so_far))
    scored = summed.withColumn("_score", F.col("_sum") - F.least(F.lit(0.0), F.min("_sum").over(so_far)))
    stretches = scored.withColumn("_resets", F.count_if(F.col("_score") <= 0).over(so_far)).where("_score > 0")
    return (stretches.groupBy(*keys, "direction", "_resets").agg(
        F.min("_t").alias("drift_start"), F.min(F.when(F.col("_score") > limit, F.col("_t"))).alias("detected_at"),
        F.max("_t").alias("drift_end"), F.count("*").alias("rows"), F.max("_score").alias("peak_score"))
        .where("detected_at is not null").drop("_resets"))
