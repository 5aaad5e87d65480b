"""Time-bucket rollups of readings per machine.

Rollups group by ``(keys, bucket start)`` with built-in aggregates, so Spark
runs a partial aggregate before the shuffle and a final one after it: only one
row per machine and bucket per input split crosses the network, and a machine
that sends a third of all rows is spread over its many buckets.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigsense.functions import bucket_start, epoch_seconds, exact_mean, nan_to_null

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def duration_seconds(every: str | int) -> int:
    """``"1 hour"``, ``"15 minutes"``, ``"1 day"`` or a number of seconds."""
    if isinstance(every, int):
        return every
    m = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day|week)s?\s*", every.lower())
    if not m:
        raise ValueError(f"unsupported bucket width: {every!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def with_bucket(df: DataFrame, time_col: str, every: str | int, start_col: str = "window_start",
                end_col: str | None = "window_end") -> DataFrame:
    seconds = duration_seconds(every)
    out = df.withColumn(start_col, bucket_start(time_col, seconds))
    if end_col:
        out = out.withColumn(end_col, F.timestamp_seconds(epoch_seconds(start_col) + F.lit(seconds)))
    return out


def rollup_means(df: DataFrame, keys: Sequence[str], time_col: str, means: Mapping[str, str],
                 every: str | int = "1 hour", count_col: str | None = "readings") -> DataFrame:
    """Null-skipping means per ``keys`` and epoch-aligned UTC bucket.

    Means are exact when all values of a bucket are equal (see
    :func:`rigsense.functions.exact_mean`).  Rows without a time are dropped.  Every other row counts, repeats and
    spikes included; NaN counts as missing.  ``means`` maps output name to
    input column.  Output: ``keys``, ``window_start``, ``window_end``, one mean
    per entry of ``means`` and, unless ``count_col`` is None, the row count.
    """
    seconds = duration_seconds(every)
    aggs = [exact_mean(nan_to_null(src)).alias(out) for out, src in means.items()]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    # Rows without a time form a null bucket that is dropped after the
    # aggregation, by a count the optimizer cannot push below it: a filter on
    # the time itself would make Spark parse every time twice.
    grouped = (df.groupBy(*keys, bucket_start(time_col, seconds).alias("window_start"))
                 .agg(*aggs, F.count(time_col).alias("_timed"))
                 .where(F.col("_timed") > 0))
    return grouped.select(*keys, "window_start",
                          F.timestamp_seconds(epoch_seconds("window_start") + F.lit(seconds))
                          .alias("window_end"),
                          *[F.col(c) for c in means], *([F.col(count_col)] if count_col else []))


LOG_MEANS = {"avg_temp": "engine_temp", "avg_psi": "hydraulic_psi", "avg_rpm": "rpm"}
VIBRATION_MEANS = {"avg_vib": "vibration_hz"}


def log_rollup(logs: DataFrame, every: str | int = "1 hour") -> DataFrame:
    """Hourly (or ``every``) log means per machine as sent; null ids form one group."""
    return rollup_means(logs, ["equipment_id"], "event_time", LOG_MEANS, every)


def vibration_rollup(vibration: DataFrame, every: str | int = "1 hour") -> DataFrame:
    return rollup_means(vibration, ["equipment_id"], "event_time", VIBRATION_MEANS, every)


def feed_rollup(logs: DataFrame, vibration: DataFrame, every: str | int = "1 hour",
                id_col: str = "equipment_id", time_col: str = "event_time") -> DataFrame:
    """Both feeds rolled up into one row per machine and bucket seen in either.

    This equals the full outer join of the two rollups on ``(id, bucket)``
    (``align_feeds``) but needs one aggregation and no join: the feeds are
    unioned and aggregated together, and rows with a null id also group by
    their feed, because plain equality never matches two null ids.  Output:
    id, ``window_start``, ``window_end``, the four means, per-feed counts and
    ``_null_feed`` (which feed a null-id row came from; null for known ids).
    """
    seconds = duration_seconds(every)
    metric_cols = ["engine_temp", "hydraulic_psi", "rpm", "vibration_hz"]
    null_d = F.lit(None).cast("double")
    log_part = logs.select(F.col(id_col), F.col(time_col),
                           *[F.col(c) for c in metric_cols[:3]],
                           null_d.alias("vibration_hz"), F.lit(1).alias("_is_log"))
    vib_part = vibration.select(F.col(id_col), F.col(time_col),
                                *[null_d.alias(c) for c in metric_cols[:3]],
                                F.col("vibration_hz"), F.lit(0).alias("_is_log"))
    both = log_part.unionByName(vib_part)
    null_feed = F.when(F.col(id_col).isNull(), F.col("_is_log")).alias("_null_feed")
    grouped = both.groupBy(F.col(id_col), null_feed,
                           bucket_start(time_col, seconds).alias("window_start")).agg(
        exact_mean(nan_to_null("engine_temp")).alias("avg_temp"),
        exact_mean(nan_to_null("hydraulic_psi")).alias("avg_psi"),
        exact_mean(nan_to_null("rpm")).alias("avg_rpm"),
        exact_mean(nan_to_null("vibration_hz")).alias("avg_vib"),
        F.sum("_is_log").alias("log_readings"),
        F.sum(1 - F.col("_is_log")).alias("vibration_readings"),
        F.count(time_col).alias("_timed"),
    ).where(F.col("_timed") > 0)
    return grouped.select(
        F.col(id_col), "window_start",
        F.timestamp_seconds(epoch_seconds("window_start") + F.lit(seconds)).alias("window_end"),
        "avg_temp", "avg_psi", "avg_rpm", "avg_vib",
        F.col("log_readings").cast("long").alias("log_readings"),
        F.col("vibration_readings").cast("long").alias("vibration_readings"),
        F.col("_null_feed"))
