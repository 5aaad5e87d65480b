"""Landing formats round-trip, readers select their own files, and the plans
have the intended shape.  Readings are made up for the tests."""

import os

from pyspark.sql import functions as F

from rigsense import schemas
from rigsense.plans import features, landing
from rigsense.plans.catalog import JOBS
from rigsense.sources import (PartitionVersions,
                              read_sensor_logs, read_vibration_readings)

LOG_ROWS = [
    ("2026-06-01T00:00:05Z", "EXC-000001", ("v1", "OPC-UA"), (80.5, 3000.25, 1800.0), "2026-06-01"),
    ("2026-06-01T23:59:59+00:00", "EXC-000001", None, (None, None, None), "2026-06-02"),
    ("2026-06-02 00:00:00", " exc-000001", ("v1", None), None, "2026-06-02"),
    ("2026-06-02T01:00:00+07:00", None, ("v2", "MQTT"), (float("nan"), 1.0, 2.0), "2026-06-02"),
    ("2026-06-02T01:00:00+07:00", None, ("v2", "MQTT"), (float("nan"), 1.0, 2.0), "2026-06-02"),
    ("N/A", "EXC-000002", None, (1.0, 2.0, 3.0), "2026-06-02"),
]
VIB_ROWS = [
    ("2026-06-01T00:00:10Z", "EXC-000001", "50.25", "2026-06-01"),
    ("2026-06-01T00:00:20Z", "EXC-000001", "", "2026-06-01"),
    ("2026-06-01T00:00:30Z", "EXC-000001", None, "2026-06-01"),
    ("2026-06-01T00:00:40Z", "EXC-000001", "51,20", "2026-06-01"),
    ("2026-06-01T00:00:50Z", "EXC-000001", "-3", "2026-06-01"),
    ("bad", "EXC-000001", "1.0", "2026-06-01"),
]


def _raw_logs(spark):
    return spark.createDataFrame(LOG_ROWS, schemas.SENSOR_LOGS_SCHEMA)


def _raw_vib(spark):
    return spark.createDataFrame(VIB_ROWS, schemas.VIBRATION_READINGS_SCHEMA)


def test_compaction_replaces_only_given_dates(spark, tmp_path):
    out = str(tmp_path / "compact")
    layer = PartitionVersions(spark, out, "file_date")
    landing.compact_feeds(_raw_logs(spark), _raw_vib(spark), out)
    assert layer.read().count() == 12
    one_day = _raw_logs(spark).where(F.col("file_date") == "2026-06-01")
    landing.compact_feeds(one_day, _raw_vib(spark).where(F.lit(False)), out)
    after = layer.read()
    assert after.where(F.col("file_date") == "2026-06-02").count() == 5
    assert after.where(F.col("file_date") == "2026-06-01").count() == 1
    assert dict(after.dtypes)["file_date"] == "date"


def test_unpublished_partition_version_is_not_read(spark, tmp_path):
    out = str(tmp_path / "compact")
    layer = PartitionVersions(spark, out, "file_date")
    landing.compact_feeds(_raw_logs(spark), _raw_vib(spark), out)
    # A stopped run: files of version 9 for one date, but no commit marker.
    (_raw_vib(spark).limit(1).select(F.lit("x").alias("feed"), F.to_date(F.lit("2026-06-01"))
                                      .alias("file_date"), F.lit(9).alias("v"))
     .write.partitionBy("file_date", "v").mode("append").parquet(out))
    assert layer.read().count() == 12


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_two_shuffles_and_no_python(spark, small_root):
    plan = _plan(features.feature_rows(spark, small_root))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Python" not in plan
    assert "ReadSchema: struct<timestamp:string,equipment_id:string,metrics:struct" in plan or \
        "metadata" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_date_range_reaches_the_scan(spark, small_root):
    plan = _plan(features.features_for_date_range(spark, small_root))
    assert "PushedFilters: [IsNotNull(file_date), GreaterThanOrEqual(file_date,2026-06-08)" in plan


def test_no_job_evaluates_python(spark, small_root):
    skip = {"equipment_features", "refresh_features", "upsert_features", "load_row_counts",
            "replace_staging_features", "incremental_refresh_machines", "quarantine_sensor_logs",
            "quarantine_vibration_readings", "land_sensor_logs_json", "land_vibration_csv",
            "compact_raw_to_parquet"} | {n for n in JOBS if n.startswith("streaming_")}
    for name, job in JOBS.items():
        if name in skip:
            continue
        plan = _plan(job(spark, small_root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_raw_reads_use_declared_schemas(spark, small_root):
    assert read_sensor_logs(spark, small_root).schema == schemas.SENSOR_LOGS_SCHEMA
    assert read_vibration_readings(spark, small_root).schema == schemas.VIBRATION_READINGS_SCHEMA
