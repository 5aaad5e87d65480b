"""Alerts on machine-hours while their raw files arrive.

The stream keeps hourly sums of both feeds per machine (see
:mod:`rigsense.streaming.rollup`).  The alerts are derived from those hours and
the machine's history in the warehouse whenever they are read, so a late reading
can raise, change or withdraw one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigsense.functions import abs_zscore, nan_to_null

METRICS = {"temp": "avg_temp", "vib": "avg_vib"}


def warehouse_baselines(features: DataFrame) -> DataFrame:
    """Mean and sample deviation of each alert metric per machine over a stored
    feature table; the deviation is null when all values are equal."""
    def spread(metric: str, source: str) -> list:
        value = nan_to_null(source)
        return [F.avg(value).alias(f"_mean_{metric}"),
                F.when(F.min(value) < F.max(value), F.stddev_samp(value)).alias(f"_sd_{metric}")]
    return features.where(F.col("equipment_id").isNotNull()).groupBy("equipment_id").agg(
        *[c for metric, source in METRICS.items() for c in spread(metric, source)])


def sensor_alerts(hours: DataFrame, features: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Hours whose mean lies more than ``threshold`` deviations from the machine's
    mean in ``features``, one row per metric."""
    joined = hours.join(warehouse_baselines(features), "equipment_id")
    each = F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(source).alias("value"), F.col(f"_mean_{m}").alias("baseline_mean"),
                 abs_zscore(source, f"_mean_{m}", f"_sd_{m}").alias("z_score")) for m, source in METRICS.items()]))
    return joined.select("equipment_id", "window_start", each).where(F.col("z_score") > threshold)
