"""Data-quality and raw-feed monitoring jobs.

These jobs look at the readings before any hourly rollup: quarantines, late
and repeated arrivals, conflicting readings, missing values, cadence,
stuck sensors, spikes, operating sessions and telemetry gaps.  Ids are taken
as sent (case and spaces matter) unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rigsense import schemas
from rigsense.functions import HOUR_SECONDS, epoch_seconds, hour_start, parse_event_time, utc_date
from rigsense.operators.quality import (classify, copies_per_group, log_quarantine_reason,
                                        vibration_quarantine_reason)
from rigsense.operators.rollup import feed_rollup
from rigsense.operators.sessions import hour_gaps, sessionize
from rigsense.session import join_path, open_file_per_value, run_folder
from rigsense.sources import (log_readings, read_sensor_logs, read_vibration_readings,
                              vibration_readings)

FEED_METRICS = {"log": ["engine_temp", "hydraulic_psi", "rpm"], "vibration": ["vibration_hz"]}
METRIC_NAMES = {"engine_temp": "engine_temp_c", "hydraulic_psi": "hydraulic_psi", "rpm": "rpm",
                "vibration_hz": "vibration_hz"}


def _known(df: DataFrame) -> DataFrame:
    """Rows with an id.  Rows without a parsed time are dropped after each
    aggregation (by a count of times), never by a filter on the parsed time
    before it: Spark would push that filter below the projection and parse
    every time twice."""
    return df.where(F.col("equipment_id").isNotNull())


def _timed_count():
    return F.count("event_time").alias("_timed")


def _has_time():
    return F.col("_timed") > 0


def split_quarantine(classified: DataFrame, out_dir: str) -> dict[str, int]:
    """Write clean and quarantined rows as two tables in one pass, and count both.

    The rows are classified once and written once, partitioned by a
    ``quality`` column: ``<out_dir>/quality=clean`` is the clean table and
    ``<out_dir>/quality=quarantined`` the quarantine, each a Parquet table in
    its own folder.  Both keep the raw columns (the quarantine adds
    ``reason``), so quarantined rows can be repaired and replayed.  The counts
    come from an observation taken while writing, not from another pass.
    """
    obs = Observation("quality")
    routed = classified.withColumn(
        "quality", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined")))
    observed = routed.observe(obs, F.count(F.when(F.col("reason").isNull(), 1)).alias("clean"),
                              F.count(F.col("reason")).alias("quarantined"))
    with open_file_per_value(classified.sparkSession, 2):
        observed.write.mode("errorifexists").partitionBy("quality").parquet(out_dir)
    counts = obs.get
    return {"clean": int(counts["clean"]), "quarantined": int(counts["quarantined"])}


def _read_part(spark: SparkSession, out_dir: str, quality: str, raw: StructType) -> DataFrame:
    # The schema is declared and the parent folder read, so a part without rows,
    # which has no folder, reads as empty.
    schema = StructType([*raw.fields, StructField("reason", StringType()), StructField("quality", StringType())])
    return spark.read.schema(schema).parquet(out_dir).where(F.col("quality") == quality).drop("quality")


def read_clean(spark: SparkSession, out_dir: str, raw: StructType) -> DataFrame:
    """The clean rows under ``out_dir``; ``raw`` is the schema of the feed."""
    return _read_part(spark, out_dir, "clean", raw).drop("reason")


def read_quarantined(spark: SparkSession, out_dir: str, raw: StructType) -> DataFrame:
    return _read_part(spark, out_dir, "quarantined", raw)


def quarantine_sensor_logs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Split raw log rows into a clean table and a quarantine with the first
    failing reason; returns the quarantine as written."""
    out = out_dir or run_folder(spark, "quarantine_sensor_logs")
    split_quarantine(classify(read_sensor_logs(spark, root), log_quarantine_reason), out)
    return read_quarantined(spark, out, schemas.SENSOR_LOGS_SCHEMA).select(
        "timestamp", "equipment_id", "file_date", "reason")


def quarantine_vibration_readings(spark: SparkSession, root: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Split raw vibration rows into a clean table and a quarantine with the
    first failing reason; returns the quarantine as written."""
    out = out_dir or run_folder(spark, "quarantine_vibration_readings")
    split_quarantine(classify(read_vibration_readings(spark, root), vibration_quarantine_reason),
                     out)
    return read_quarantined(spark, out, schemas.VIBRATION_READINGS_SCHEMA).select(
        "timestamp", "equipment_id", "vibration_hz", "file_date", "reason")


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Readings landed in a later date folder than their UTC event date, per
    feed, machine and delay in days."""
    def per_feed(df: DataFrame, feed: str) -> DataFrame:
        return _known(df).select(
            F.lit(feed).alias("feed"), "equipment_id", "event_time",
            F.date_diff("file_date", utc_date("event_time")).alias("delay_days"))
    rows = per_feed(log_readings(spark, root), "log").unionByName(
        per_feed(vibration_readings(spark, root), "vibration"))
    # The delay test reads an aggregate so it stays after the aggregation.
    return (rows.groupBy("feed", "equipment_id", "delay_days")
            .agg(F.count(F.lit(1)).alias("readings"), F.min("event_time").alias("first_event"),
                 F.max("event_time").alias("last_event"), F.min("delay_days").alias("_delay"))
            .where(F.col("_delay") >= 1).drop("_delay"))


def duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings that arrived more than once, identical in every field
    (landing date included), per feed and machine."""
    logs = read_sensor_logs(spark, root).withColumn("feed", F.lit("log"))
    vib = read_vibration_readings(spark, root).withColumn("feed", F.lit("vibration"))
    log_cols = ["feed", "timestamp", "equipment_id", "metadata", "metrics", "file_date"]
    vib_cols = ["feed", "timestamp", "equipment_id", "vibration_hz", "file_date"]
    return copies_per_group(logs, ["feed", "equipment_id"], log_cols).unionByName(
        copies_per_group(vib, ["feed", "equipment_id"], vib_cols))


def conflicting_readings(spark: SparkSession, root: str) -> DataFrame:
    """Machine-seconds that carry at least two different log readings
    (temperature, pressure, RPM as sent; nulls equal to nulls)."""
    raw = read_sensor_logs(spark, root)
    rows = raw.select(
        "equipment_id", parse_event_time("timestamp").alias("event_time"),
        F.col("metrics.engine_temp_c").alias("t"), F.col("metrics.hydraulic_psi").alias("p"),
        F.col("metrics.rpm").alias("r"))
    variants = _known(rows).groupBy("equipment_id", "event_time", "t", "p", "r").agg(
        F.count(F.lit(1)).alias("_n"), _timed_count())
    return (variants.groupBy("equipment_id", "event_time")
            .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("variants"),
                 F.sum("_timed").alias("_timed"))
            .where((F.col("variants") >= 2) & _has_time()).drop("_timed"))


def reading_null_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of missing readings per machine, UTC day and metric."""
    def per_feed(df: DataFrame, metrics: list[str]) -> DataFrame:
        grouped = _known(df).groupBy("equipment_id", utc_date("event_time").alias("day")).agg(
            F.count(F.lit(1)).alias("rows"), _timed_count(),
            *[F.count(F.when(F.col(m).isNull(), 1)).alias(f"_miss_{m}") for m in metrics]
        ).where(_has_time())
        stacked = F.inline(F.array(*[
            F.struct(F.lit(METRIC_NAMES[m]).alias("metric"), F.col(f"_miss_{m}").alias("missing"))
            for m in metrics]))
        return grouped.select("equipment_id", "day", "rows", stacked)
    rows = per_feed(log_readings(spark, root), FEED_METRICS["log"]).unionByName(
        per_feed(vibration_readings(spark, root), FEED_METRICS["vibration"]))
    return rows.select("equipment_id", "day", "metric", "rows", "missing",
                       (F.col("missing") / F.col("rows")).alias("null_share"))


def reading_completeness(spark: SparkSession, root: str, log_per_hour: int = 60,
                         vibration_per_hour: int = 360) -> DataFrame:
    """Distinct event seconds per machine-hour in each feed against the
    expected cadence (one log a minute, one vibration reading each 10 s)."""
    def seconds(df: DataFrame, is_log: int) -> DataFrame:
        return _known(df).select("equipment_id", epoch_seconds("event_time").alias("_sec"),
                                 F.lit(is_log).alias("_is_log"))
    readings = seconds(log_readings(spark, root), 1).unionByName(seconds(vibration_readings(spark, root), 0))
    # One row for a quarter of an hour instead of one for each second: the seconds seen
    # are the bits of 15 numbers, one for each minute.
    minutes = [f"_minute_{n}" for n in range(15)]
    bit = F.expr("shiftleft(1L, cast(pmod(_sec, 60) as int))")
    minute = F.pmod(F.floor(F.col("_sec") / 60), F.lit(15))
    quarters = (readings.select("equipment_id", "_is_log", (F.col("_sec") - F.pmod("_sec", F.lit(900))).alias("_quarter"),
                                minute.alias("_minute"), bit.alias("_bit"))
                .groupBy("equipment_id", "_quarter", "_is_log")
                .agg(*[F.bit_or(F.when(F.col("_minute") == n, F.col("_bit"))).alias(m) for n, m in enumerate(minutes)]))
    seen = sum((F.coalesce(F.bit_count(m), F.lit(0)) for m in minutes), F.lit(0))
    hour = F.timestamp_seconds(F.col("_quarter") - F.pmod("_quarter", F.lit(HOUR_SECONDS)))
    per_hour = quarters.groupBy("equipment_id", hour.alias("window_start")).agg(
        F.sum(seen * F.col("_is_log")).cast("long").alias("log_seconds"),
        F.sum(seen * (1 - F.col("_is_log"))).cast("long").alias("vib_seconds"),
        F.count("_quarter").alias("_timed")).where(_has_time()).drop("_timed")
    return per_hour.withColumns({
        "log_ratio": F.col("log_seconds") / F.lit(float(log_per_hour)),
        "vib_ratio": F.col("vib_seconds") / F.lit(float(vibration_per_hour))})


def _hourly_spread(spark: SparkSession, root: str) -> DataFrame:
    """Usable readings, minimum and maximum of each metric per machine-hour.

    All metrics of a feed are aggregated side by side and unpivoted afterwards,
    so no raw row is multiplied before the shuffle."""
    def per_feed(df: DataFrame, metrics: list[str]) -> DataFrame:
        hours = _known(df).groupBy("equipment_id", hour_start("event_time").alias("window_start")).agg(
            _timed_count(), *[F.struct(F.lit(METRIC_NAMES[m]).alias("metric"), F.count(m).alias("readings"),
                                       F.min(m).alias("min_value"), F.max(m).alias("max_value")).alias(m)
                              for m in metrics]).where(_has_time())
        return hours.select("equipment_id", "window_start", F.inline(F.array(*metrics))).where(F.col("readings") > 0)
    return per_feed(log_readings(spark, root), FEED_METRICS["log"]).unionByName(
        per_feed(vibration_readings(spark, root), FEED_METRICS["vibration"]))


def flat_sensor_hours(spark: SparkSession, root: str, min_readings: int = 10) -> DataFrame:
    """Machine-hours where a metric held one value for at least
    ``min_readings`` readings: a sign of a stuck sensor."""
    return (_hourly_spread(spark, root)
            .where((F.col("readings") >= min_readings) & (F.col("min_value") == F.col("max_value")))
            .withColumnRenamed("min_value", "value").drop("max_value"))


def hourly_reading_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Minimum and maximum of each metric per machine-hour."""
    return _hourly_spread(spark, root)


def operating_sessions(spark: SparkSession, root: str, max_gap_minutes: int = 10) -> DataFrame:
    """Each machine's log split into sessions separated by silences longer
    than ``max_gap_minutes``; see :func:`rigsense.operators.sessions.sessionize`."""
    return sessionize(log_readings(spark, root), "equipment_id", "event_time", "engine_temp",
                      max_gap_minutes * 60).withColumnRenamed("mean_value", "mean_temp")


def telemetry_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of hours with no reading between two reported hours of a machine."""
    logs = _known(log_readings(spark, root))
    vib = _known(vibration_readings(spark, root))
    hours = feed_rollup(logs, vib, "1 hour").select("equipment_id", "window_start")
    return hour_gaps(hours, "equipment_id", "window_start")
