"""Per-machine baselines and z-score flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigsense.functions import abs_zscore, flag_above


def entity_baseline(df: DataFrame, keys: Sequence[str], col: str, mean_col: str = "_mean",
                    sd_col: str = "_sd", count_col: str | None = None) -> DataFrame:
    """Attach each entity's mean and sample standard deviation of ``col``
    (divisor n - 1, null for fewer than two values) to all of its rows.

    The baseline is the entity's whole input, the row itself and later rows
    included, and every row weighs the same.
    """
    w = Window.partitionBy(*keys)
    out = df.withColumns({mean_col: F.avg(col).over(w), sd_col: F.stddev_samp(col).over(w)})
    if count_col:
        out = out.withColumn(count_col, F.count(col).over(w))
    return out


def score_against_baseline(df: DataFrame, keys: Sequence[str], col: str, z_col: str,
                           flag_col: str | None, threshold: float = 2.0,
                           min_stddev: float = 0.0, keep_baseline: bool = False,
                           mean_col: str = "_mean", sd_col: str = "_sd") -> DataFrame:
    """Add ``|col - mean| / sd`` over each entity's own history and a flag
    ``z > threshold``.  The score is null when the value is null, the entity
    has fewer than two values or its deviation is at or below ``min_stddev``;
    the flag is null with the score."""
    out = entity_baseline(df, keys, col, mean_col, sd_col)
    out = out.withColumn(z_col, abs_zscore(col, mean_col, sd_col, min_stddev))
    if flag_col:
        out = out.withColumn(flag_col, flag_above(z_col, threshold))
    if not keep_baseline:
        out = out.drop(mean_col, sd_col)
    return out


def baseline_table(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """One row per entity: rows, non-null values, mean and sample deviation."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hours"),
        F.count(col).alias("scored_hours"),
        F.avg(col).alias("mean"),
        F.stddev_samp(col).alias("sd"),
    )
