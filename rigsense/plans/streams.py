"""Streaming jobs over a lake root.

Each job streams the feed's table from ``root`` (all files available now, at
most ``files_per_batch`` in each micro-batch), maintains its keyed table and checkpoint in a run
folder, and returns the keyed table as it stands when the stream is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigsense.session import join_path, run_folder
from rigsense.streaming.alerts import sensor_alerts
from rigsense.streaming.ingest import ingested_readings, run_ingest
from rigsense.streaming.quarantine import read_quarantine, run_quarantine
from rigsense.streaming.rollup import (hourly_feature_table, hourly_log_means_table,
                                       hourly_vibration_table, run_feature_rollup,
                                       run_log_rollup, run_vibration_rollup)


def _table(root: str, name: str) -> str:
    # As a pattern, the path may name a single file or a folder of part files; a
    # stream from a plain path takes folders only.
    return join_path(root, f"{name}.parque[t]")


def streaming_hourly_log_means(spark: SparkSession, root: str, work_dir: str | None = None,
        files_per_batch: int | None = None) -> DataFrame:
    """Hourly log means maintained from arriving log files; late files still
    revise their hours."""
    work = work_dir or run_folder(spark, "streaming_hourly_log_means")
    table = join_path(work, "table")
    run_log_rollup(spark, _table(root, "sensor_logs"), table, join_path(work, "checkpoint"),
                   max_files_per_trigger=files_per_batch)
    return hourly_log_means_table(spark, table)


def streaming_hourly_vibration_mean(spark: SparkSession, root: str,
                                    work_dir: str | None = None,
        files_per_batch: int | None = None) -> DataFrame:
    """Hourly vibration means maintained from arriving CSV-derived files."""
    work = work_dir or run_folder(spark, "streaming_hourly_vibration_mean")
    table = join_path(work, "table")
    run_vibration_rollup(spark, _table(root, "vibration_readings"), table, join_path(work, "checkpoint"),
                         max_files_per_trigger=files_per_batch)
    return hourly_vibration_table(spark, table)


def streaming_rollup_upsert(spark: SparkSession, root: str, work_dir: str | None = None,
        files_per_batch: int | None = None) -> DataFrame:
    """Both feeds streamed into one keyed hourly table per known machine."""
    work = work_dir or run_folder(spark, "streaming_rollup_upsert")
    table = join_path(work, "table")
    run_feature_rollup(spark, _table(root, "sensor_logs"), _table(root, "vibration_readings"), table,
                       join_path(work, "checkpoint"), max_files_per_trigger=files_per_batch)
    return hourly_feature_table(spark, table)


def streaming_quarantine(spark: SparkSession, root: str, work_dir: str | None = None,
        files_per_batch: int | None = None) -> DataFrame:
    """Arriving log rows routed to clean and quarantine tables; returns the
    quarantine."""
    work = work_dir or run_folder(spark, "streaming_quarantine")
    out = join_path(work, "out")
    run_quarantine(spark, _table(root, "sensor_logs"), out, join_path(work, "checkpoint"),
                   max_files_per_trigger=files_per_batch)
    return read_quarantine(spark, out)


def streaming_sensor_alerts(spark: SparkSession, log_folder: str, vibration_folder: str, features: DataFrame,
                            work_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Temperature and vibration alerts from the raw files landed so far, judged
    against the stored feature table ``features``.  Run again with the same
    ``work_dir``, it reads only new files."""
    work = work_dir or run_folder(spark, "streaming_sensor_alerts")
    table = join_path(work, "table")
    run_feature_rollup(spark, log_folder, vibration_folder, table, join_path(work, "checkpoint"),
                       max_files_per_trigger=files_per_batch, landed=True)
    return sensor_alerts(hourly_feature_table(spark, table), features)


def ingest_landed_files(spark: SparkSession, log_folder: str, vibration_folder: str, work_dir: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """The table of usable readings after taking in the raw files landed so far.
    Run again with the same ``work_dir``, it reads only new files."""
    work = work_dir or run_folder(spark, "ingest_landed_files")
    out = join_path(work, "out")
    run_ingest(spark, log_folder, vibration_folder, out, join_path(work, "checkpoint"), files_per_batch)
    return ingested_readings(spark, out)
