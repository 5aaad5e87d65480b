"""Feature jobs: rollups, alignment, fill and the hourly feature table.

Each job takes ``(spark, root)``, where ``root`` holds the lake tables, and
returns a DataFrame.  Jobs that must persist data write under the session's
warehouse folder (see :func:`rigsense.session.warehouse_root`) unless a
folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigsense.operators import (aligned_hours, baseline_table, build_features, fill_hours,
                                log_rollup, to_feature_table, vibration_rollup)
from rigsense.operators.features import FEATURE_MEANS, flatten_feature_table
from rigsense.operators.latest import with_latest_before
from rigsense.operators.rollup import feed_rollup
from rigsense.session import join_path, warehouse_root
from rigsense.sources import VersionedTable, log_readings, vibration_readings


def feature_rows(spark: SparkSession, root: str, every: str | int = "1 hour",
                 threshold: float = 2.0, min_stddev: float = 0.0,
                 include_null_ids: bool = False) -> DataFrame:
    """Flat feature rows from all raw rows of a lake root (lazy, nothing written)."""
    return build_features(log_readings(spark, root), vibration_readings(spark, root), every,
                          threshold, min_stddev, include_null_ids)


def report_hours(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """The flat feature rows of known machines that reports start from: those of the
    stored feature table ``features``, or built from the raw feeds when it is None."""
    if features is None:
        return feature_rows(spark, root)
    return flatten_feature_table(features).where(F.col("equipment_id").isNotNull())


def hourly_log_means(spark: SparkSession, root: str) -> DataFrame:
    """Null-skipping hourly means of temperature, pressure and RPM per machine
    as sent (null ids one group), with the number of rows in the hour."""
    return log_rollup(log_readings(spark, root), "1 hour")


def daily_log_means(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`hourly_log_means` over UTC days: means of all the day's
    readings, not means of hourly means."""
    return log_rollup(log_readings(spark, root), "1 day")


def hourly_vibration_mean(spark: SparkSession, root: str) -> DataFrame:
    """Ten-second vibration readings downsampled to hourly means per machine."""
    return vibration_rollup(vibration_readings(spark, root), "1 hour")


def align_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Hourly log and vibration rollups matched on machine and hour, keeping
    hours seen by one feed only; null-id hours of the two feeds stay apart."""
    return aligned_hours(log_readings(spark, root), vibration_readings(spark, root)).select(
        "equipment_id", "window_start", *FEATURE_MEANS)


def forward_fill_features(spark: SparkSession, root: str) -> DataFrame:
    """Aligned hourly rows of known machines with each mean carried forward
    from the machine's latest earlier value of the same column."""
    aligned = aligned_hours(log_readings(spark, root), vibration_readings(spark, root))
    return fill_hours(aligned).select("equipment_id", "window_start", *FEATURE_MEANS)


def fill_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per machine and mean column: hours, values the fill supplied and values
    still empty after it."""
    aligned = aligned_hours(log_readings(spark, root), vibration_readings(spark, root))
    before = aligned.where(F.col("equipment_id").isNotNull()).select(
        "equipment_id", "window_start",
        *[F.col(c).isNull().alias(f"_was_null_{c}") for c in FEATURE_MEANS], *FEATURE_MEANS)
    filled = fill_hours(before)
    per_machine = filled.groupBy("equipment_id").agg(
        F.count(F.lit(1)).alias("hours"),
        *[F.count(F.when(F.col(f"_was_null_{c}") & F.col(c).isNotNull(), 1)).alias(f"filled_{c}")
          for c in FEATURE_MEANS],
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{c}") for c in FEATURE_MEANS])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"filled_{c}").alias("filled"),
                 F.col(f"null_{c}").alias("still_null")) for c in FEATURE_MEANS]))
    return per_machine.select("equipment_id", "hours", stacked).select(
        "equipment_id", "column_name", "hours", "filled", "still_null")


def temperature_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Each machine's hours, scored hours, mean and sample deviation of filled
    hourly temperature."""
    aligned = aligned_hours(log_readings(spark, root), vibration_readings(spark, root))
    return baseline_table(fill_hours(aligned), ["equipment_id"], "avg_temp").select(
        "equipment_id", "hours", "scored_hours", F.col("mean").alias("mean_temp"),
        F.col("sd").alias("sd_temp"))


def one_sided_hours(spark: SparkSession, root: str) -> DataFrame:
    """Machine-hours with rows in exactly one feed, for machines that have a
    vibration sensor (appear in the vibration feed at some time)."""
    logs = log_readings(spark, root).where(F.col("equipment_id").isNotNull())
    vib = vibration_readings(spark, root).where(F.col("equipment_id").isNotNull())
    hours = feed_rollup(logs, vib, "1 hour")
    # A machine has a vibration sensor when any of its hours holds vibration
    # rows: a window over the machine's hourly rows, so the rollup is read once.
    has_vib = F.max(F.col("vibration_readings") > 0).over(Window.partitionBy("equipment_id"))
    one = (hours.withColumn("_has_vib", has_vib)
           .where(F.col("_has_vib")
                  & ((F.col("log_readings") == 0) | (F.col("vibration_readings") == 0))))
    return one.select("equipment_id", "window_start",
                      F.when(F.col("log_readings") > 0, F.lit("log")).otherwise(F.lit("vibration"))
                      .alias("present"),
                      F.greatest("log_readings", "vibration_readings").alias("readings"))


def equipment_features(spark: SparkSession, root: str, curated_path: str | None = None,
                       every: str | int = "1 hour", threshold: float = 2.0) -> DataFrame:
    """The hourly feature table from both raw feeds, published as the new
    version of the curated dataset (replacing the earlier one for every
    reader) and returned as read back.

    Null-id hours of the two feeds are kept as separate rows, unscored.  Without
    ``curated_path``, the dataset lies in this application's warehouse folder.
    """
    curated = VersionedTable(spark, curated_path or join_path(warehouse_root(spark), "curated",
                                                              "equipment_features"))
    flat = feature_rows(spark, root, every, threshold, include_null_ids=True)
    curated.publish(to_feature_table(flat))
    return curated.read()


def equipment_features_daily(spark: SparkSession, root: str) -> DataFrame:
    """The feature job with one-day buckets, for machines with a known id."""
    return feature_rows(spark, root, "1 day").select(
        "equipment_id", "window_start", *FEATURE_MEANS, "z_score_temp", "is_temp_anomaly")


def features_for_date_range(spark: SparkSession, root: str, first_date: str = "2026-06-08",
                            last_date: str = "2026-06-14") -> DataFrame:
    """The hourly features computed only from rows landed in a range of date
    folders (whatever their event time); fill and scores see only that range."""
    logs = log_readings(spark, root, first_date, last_date)
    vib = vibration_readings(spark, root, first_date, last_date)
    return build_features(logs, vib, "1 hour", include_null_ids=True)


def readings_with_vibration(spark: SparkSession, root: str, within_seconds: int = 60) -> DataFrame:
    """Every log reading of a known machine with its latest vibration of the last
    minute, for models finer than hourly means.  Values sent for one second are
    averaged; unusable ones are passed over."""
    logs = log_readings(spark, root).where(F.col("equipment_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "event_time", "equipment_id", "engine_temp", "hydraulic_psi", "rpm")
    measured = vibration_readings(spark, root).where(F.col("vibration_hz").isNotNull()) \
        .groupBy("equipment_id", "event_time").agg(F.avg("vibration_hz").alias("vibration_hz"))
    return with_latest_before(logs, measured, "equipment_id", "event_time", ["vibration_hz"], within_seconds, "vibration_time")
