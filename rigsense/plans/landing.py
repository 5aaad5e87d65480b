"""Scans of the raw feeds and the landing and compaction jobs.

* ``scan_*`` read a feed with its declared schema and return the typed layer.
* ``land_*`` write readings in the raw landing formats (JSON Lines logs,
  headed CSV vibration) under ``date=`` folders by UTC event date and read
  them back through the raw readers, so a round trip can be checked.
* ``compact_raw_to_parquet`` turns both feeds into one typed, columnar layer
  partitioned by landing date, replacing only the dates it is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsense import schemas
from rigsense.functions import format_utc_iso, utc_date
from rigsense.session import join_path, run_folder
from rigsense.sources import (PartitionVersions, log_readings, read_csv_readings, read_json_logs,
                              read_sensor_logs, read_vibration_readings, vibration_readings,
                              write_csv_by_date, write_json_by_date)
from rigsense.sources.tables import scan_sensor_logs, scan_vibration_readings


def scan_sensor_logs_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed log layer: one row per raw row, bad rows kept with null fields."""
    return log_readings(spark, root)


def scan_vibration_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed vibration layer: one row per raw row."""
    return vibration_readings(spark, root)


def land_log_records(logs_raw: DataFrame, landing_root: str, compression: str = "none") -> None:
    """Write raw log rows with a parseable time as JSON Lines records under
    ``date=`` folders by UTC event date; null fields are written as null."""
    typed = scan_sensor_logs(logs_raw, keep=["metadata", "metrics"])
    records = typed.where(F.col("event_time").isNotNull()).select(
        format_utc_iso("event_time").alias("timestamp"), "equipment_id", "metadata",
        F.struct(*[F.when(~F.isnan(F.col("metrics").getField(f)), F.col("metrics").getField(f))
                   .alias(f) for f in ("engine_temp_c", "hydraulic_psi", "rpm")]).alias("metrics"),
        utc_date("event_time").alias("date"))
    write_json_by_date(records, landing_root, compression=compression)


def land_vibration_rows(vibration_raw: DataFrame, landing_root: str, compression: str = "none") -> None:
    """Write raw vibration rows with a parseable time as headed CSV under
    ``date=`` folders by UTC event date; a value that is not a plain decimal
    is written as an empty field."""
    typed = scan_vibration_readings(vibration_raw)
    rows = typed.where(F.col("event_time").isNotNull()).select(
        format_utc_iso("event_time").alias("timestamp"), "equipment_id", "vibration_hz",
        utc_date("event_time").alias("date"))
    write_csv_by_date(rows, landing_root, compression=compression)


def land_sensor_logs_json(spark: SparkSession, root: str, landing_root: str | None = None) -> DataFrame:
    """Land the log feed as compressed JSON Lines and return it as read back."""
    out = landing_root or join_path(run_folder(spark, "landing"), "logs")
    land_log_records(read_sensor_logs(spark, root), out, "gzip")
    back = read_json_logs(spark, out)
    return back.select("timestamp", "equipment_id", F.col("metadata.firmware").alias("firmware"),
                       F.col("metadata.protocol").alias("protocol"),
                       F.col("metrics.engine_temp_c").alias("engine_temp_c"),
                       F.col("metrics.hydraulic_psi").alias("hydraulic_psi"),
                       F.col("metrics.rpm").alias("rpm"), "date")


def land_vibration_csv(spark: SparkSession, root: str, landing_root: str | None = None) -> DataFrame:
    """Land the vibration feed as compressed, headed CSV (in its own root, apart from the
    logs) and return it as read back."""
    out = landing_root or join_path(run_folder(spark, "landing"), "vibration")
    land_vibration_rows(read_vibration_readings(spark, root), out, "gzip")
    back = read_csv_readings(spark, out)
    return back.select("timestamp", "equipment_id",
                       F.col("vibration_hz").cast("double").alias("vibration_hz"), "date")


def compact_feeds(logs_raw: DataFrame, vibration_raw: DataFrame, out_path: str) -> int:
    """Write both feeds as one typed Parquet layer partitioned by landing
    date, replacing only the dates present in the input (as new versions of
    those partitions; see :class:`rigsense.sources.PartitionVersions`).
    Returns the version written."""
    null_d = F.lit(None).cast("double")
    logs = scan_sensor_logs(logs_raw).select(
        F.lit("log").alias("feed"), "event_time", "equipment_id", "engine_temp", "hydraulic_psi",
        "rpm", null_d.alias("vibration_hz"), "file_date")
    vib = scan_vibration_readings(vibration_raw).select(
        F.lit("vibration").alias("feed"), "event_time", "equipment_id",
        null_d.alias("engine_temp"), null_d.alias("hydraulic_psi"), null_d.alias("rpm"),
        "vibration_hz", "file_date")
    return PartitionVersions(logs_raw.sparkSession, out_path, "file_date").publish(
        logs.unionByName(vib), cluster_by=["feed", "equipment_id", "event_time"])


def compact_raw_to_parquet(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Both raw feeds as a typed, date-partitioned columnar layer, read back."""
    out = out_path or join_path(run_folder(spark, "compacted"), "readings")
    compact_feeds(read_sensor_logs(spark, root), read_vibration_readings(spark, root), out)
    return PartitionVersions(spark, out, "file_date").read(schemas.COMPACTED_SCHEMA).select(
        "feed", "event_time", "equipment_id", "engine_temp", "hydraulic_psi", "rpm",
        "vibration_hz", "file_date")
