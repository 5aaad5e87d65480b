"""Reading the lake's tables and turning raw feeds into typed reading layers.

A lake root holds one Parquet dataset per table, named ``<table>.parquet``.
Every read passes a declared schema, so a missing or all-null column never
changes a type, and Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rigsense import schemas
from rigsense.functions import nan_to_null, parse_event_time, plain_decimal
from rigsense.session import join_path


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


def _landing_filter(df: DataFrame, first_date: str | None, last_date: str | None) -> DataFrame:
    # file_date is ISO text, so string order is date order and the predicate
    # reaches the Parquet scan as a pushed filter (partition filter on a
    # date-partitioned layout).
    if first_date is not None:
        df = df.where(F.col("file_date") >= F.lit(first_date))
    if last_date is not None:
        df = df.where(F.col("file_date") <= F.lit(last_date))
    return df


def read_sensor_logs(spark: SparkSession, root: str, first_date: str | None = None,
                     last_date: str | None = None) -> DataFrame:
    """Raw log records with their landing date, optionally limited to a range of
    landing dates."""
    df = read_table(spark, root, "sensor_logs", schemas.SENSOR_LOGS_SCHEMA)
    return _landing_filter(df, first_date, last_date)


def read_vibration_readings(spark: SparkSession, root: str, first_date: str | None = None,
                            last_date: str | None = None) -> DataFrame:
    df = read_table(spark, root, "vibration_readings", schemas.VIBRATION_READINGS_SCHEMA)
    return _landing_filter(df, first_date, last_date)


def read_equipment(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "equipment", schemas.EQUIPMENT_SCHEMA)


def read_sites(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sites", schemas.SITES_SCHEMA)


def read_maintenance_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "maintenance_events", schemas.MAINTENANCE_EVENTS_SCHEMA)


def read_feature_target(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feature_target", schemas.FEATURE_SCHEMA)


def _as_date(c: Column) -> Column:
    return c.try_cast("date")


def scan_sensor_logs(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed log layer: parsed ``event_time`` (null when the text is not a time),
    id as sent, the three readings lifted out of ``metrics`` (``engine_temp_c``
    renamed ``engine_temp``; NaN becomes null) and ``file_date`` as a date.

    One row per input row; ``keep`` names raw columns to carry along.
    """
    cols = [parse_event_time("timestamp").alias("event_time"), F.col("equipment_id")]
    cols += [nan_to_null(F.col("metrics").getField(src)).alias(dst)
             for src, dst in schemas.LOG_METRICS.items()]
    cols.append(_as_date(F.col("file_date")).alias("file_date"))
    cols += [F.col(k) for k in keep]
    return raw.select(*cols)


def scan_vibration_readings(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed vibration layer: parsed ``event_time``, id as sent, ``vibration_hz``
    from plain decimal text only (empty, absent, NaN, comma decimals and other
    text become null) and ``file_date`` as a date."""
    cols = [parse_event_time("timestamp").alias("event_time"), F.col("equipment_id"),
            plain_decimal("vibration_hz").alias("vibration_hz"),
            _as_date(F.col("file_date")).alias("file_date")]
    cols += [F.col(k) for k in keep]
    return raw.select(*cols)


def log_readings(spark: SparkSession, root: str, first_date: str | None = None,
                 last_date: str | None = None) -> DataFrame:
    """Typed log layer of a lake root."""
    return scan_sensor_logs(read_sensor_logs(spark, root, first_date, last_date))


def vibration_readings(spark: SparkSession, root: str, first_date: str | None = None,
                       last_date: str | None = None) -> DataFrame:
    """Typed vibration layer of a lake root."""
    return scan_vibration_readings(read_vibration_readings(spark, root, first_date, last_date))
