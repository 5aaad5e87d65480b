"""Approximate statistics with mergeable sketches.

Quantiles use KLL sketches (``kll_sketch_agg_double``), built in two levels:
each machine's readings are spread over ``SALTS`` sub-groups by a hash of the
row, each sub-group is summarised (map-side partial sketches, then one
sketch per sub-group), and the at most ``SALTS`` sketches of a machine are
merged.  A machine holding a third of all readings is thus summarised by many
tasks in parallel, and no task merges more than a bounded number of sketches
for it.  Quantiles a KLL sketch returns are values from the data.  Distinct
counts use HyperLogLog sketches in the same two levels.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsense.functions import utc_date
from rigsense.sources import log_readings, vibration_readings

# Size of each KLL sketch; its rank error is about 0.3% of the group size (99% confidence).
QUANTILE_K = 1000
# Sub-groups per key in the first level of the quantile sketches.
SALTS = 32
# Log2 of the HyperLogLog register count: about 0.8% relative standard error.
HLL_LG_K = 14


def _known(df: DataFrame) -> DataFrame:
    # Rows without a parsed time are dropped after the aggregation (see
    # rigsense.plans.quality), so each time is parsed once.
    return df.where(F.col("equipment_id").isNotNull())


def salted_quantiles(rows: DataFrame, keys: Sequence[str], value: Column,
                     quantiles: Mapping[str, float], salt_cols: Sequence[str]) -> DataFrame:
    """Per ``keys``: ``n``, the number of non-null ``value``s, and one column
    per entry of ``quantiles`` (name -> rank in [0, 1]), from a two-level
    KLL sketch.  ``salt_cols`` spread a key's rows over the sub-groups."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(SALTS))
    partial = (rows.withColumn("_v", value)
               .groupBy(*keys, salt.alias("_salt"))
               .agg(F.kll_sketch_agg_double("_v", QUANTILE_K).alias("_sketch"),
                    F.count("_v").alias("_n")))
    merged = (partial.where(F.col("_n") > 0).groupBy(*keys)
              .agg(F.kll_merge_agg_double("_sketch").alias("_sketch"),
                   F.sum("_n").alias("n")))
    return merged.select(*keys, "n", *[
        F.kll_sketch_get_quantile_double("_sketch", F.lit(q)).alias(name)
        for name, q in quantiles.items()])


def approx_vibration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of vibration per machine and UTC day."""
    rows = (_known(vibration_readings(spark, root)).where(F.col("vibration_hz").isNotNull())
            .withColumn("day", utc_date("event_time")))
    # Rows without a time fall in a null day, removed after the sketches.
    out = salted_quantiles(rows, ["equipment_id", "day"], F.col("vibration_hz"),
                           {"p50": 0.5, "p95": 0.95}, ["event_time", "vibration_hz"])
    return out.where(F.col("day").isNotNull()).select("equipment_id", "day", "n", "p50", "p95")


def approx_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of each machine's temperature readings."""
    rows = _known(log_readings(spark, root))
    timed_temp = F.when(F.col("event_time").isNotNull(), F.col("engine_temp"))
    return salted_quantiles(rows, ["equipment_id"], timed_temp,
                            {"q25": 0.25, "q50": 0.5, "q75": 0.75},
                            ["event_time", "engine_temp"])


def approx_active_machines_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct machines (ids as sent) reporting per feed and UTC
    day, with exact row counts.

    Two levels of HyperLogLog sketches: ids are spread over ``SALTS``
    sub-groups by a hash of the id (each id lands in one sub-group), each
    sub-group is sketched, and a day's sketches are unioned, so a busy day is
    summarised by many tasks and no task unions more than ``SALTS`` sketches."""
    def per_feed(df: DataFrame, feed: str) -> DataFrame:
        return _known(df).select(F.lit(feed).alias("feed"), "equipment_id", "event_time",
                                 utc_date("event_time").alias("day"))
    rows = per_feed(log_readings(spark, root), "log").unionByName(
        per_feed(vibration_readings(spark, root), "vibration"))
    salt = F.pmod(F.xxhash64("equipment_id"), F.lit(SALTS))
    partial = rows.groupBy("feed", "day", salt.alias("_salt")).agg(
        F.hll_sketch_agg("equipment_id", HLL_LG_K).alias("_sketch"),
        F.count(F.lit(1)).alias("_rows"), F.count("event_time").alias("_timed"))
    merged = partial.groupBy("feed", "day").agg(
        F.hll_union_agg("_sketch").alias("_sketch"), F.sum("_rows").alias("rows"),
        F.sum("_timed").alias("_timed"))
    return (merged.where(F.col("_timed") > 0)
            .select("feed", "day", F.hll_sketch_estimate("_sketch").alias("machines"),
                    F.col("rows").cast("long").alias("rows")))
