"""Warehouse publishing, reruns and streaming restarts."""

import os
import time

import pytest
from pyspark.sql import functions as F

from rigsense import schemas
from rigsense.plans import streams, warehouse
from rigsense.plans.warehouse import (FeatureWarehouse, compute_features, merge_into_target,
                                      run_refresh, stage_features)
from rigsense.sources import (VersionedTable, read_feature_target, read_sensor_logs,
                              read_vibration_readings)
from rigsense.plans.sql import load
from tests.compare import compare, duckdb_result


def _keyed(rows):
    return sorted((r.equipment_id, r.time_window.start, r.avg_temp) for r in rows
                  if r.equipment_id is not None)


def test_versioned_table_ignores_unpublished_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert not table.exists()
    table.publish(spark.range(3))
    pending = table.write_pending(spark.range(10))
    assert table.read().count() == 3
    table.commit(pending)
    assert table.read().count() == 10
    assert table.publish(spark.range(5)) == 3


def test_refresh_twice_changes_only_null_id_rows(spark, small_root, tmp_path):
    wh = FeatureWarehouse(spark, str(tmp_path / "wh"))
    wh.seed_target(read_feature_target(spark, small_root))
    logs, vib = read_sensor_logs(spark, small_root), read_vibration_readings(spark, small_root)
    first = run_refresh(wh, logs, vib)
    once = wh.read_target().collect()
    second = run_refresh(wh, logs, vib)
    twice = wh.read_target().collect()
    assert _keyed(once) == _keyed(twice)
    null_source = compute_features(logs, vib).where(F.col("equipment_id").isNull()).count()
    assert second.target_rows == first.target_rows + null_source
    assert first.staged_rows == compute_features(logs, vib).count()


def test_stopped_target_write_leaves_previous_version(spark, small_root, tmp_path):
    wh = FeatureWarehouse(spark, str(tmp_path / "wh"))
    wh.seed_target(read_feature_target(spark, small_root))
    before = wh.read_target().count()
    logs, vib = read_sensor_logs(spark, small_root), read_vibration_readings(spark, small_root)
    stage_features(wh, compute_features(logs, vib))
    failing = wh.read_staging().repartition(4).withColumn(
        "avg_temp", F.when(F.spark_partition_id() > 0, F.raise_error(F.lit("stop")))
        .otherwise(F.col("avg_temp")).cast("double"))
    with pytest.raises(Exception):
        merge_into_target(wh, failing)
    assert wh.read_target().count() == before
    run_refresh(wh, logs, vib)
    got = wh.read_target()
    assert compare(got.collect(), got.columns,
                   duckdb_result(load("refresh_features"), small_root)) is None


def test_staging_reload_drops_earlier_rows(spark, small_root, tmp_path):
    wh = FeatureWarehouse(spark, str(tmp_path / "wh"), staging_table="staging_reload_test")
    stale = spark.createDataFrame([("GONE-1", {"start": None, "end": None}, 1.0, 1.0, 1.0, 1.0,
                                    None, None)], schemas.FEATURE_SCHEMA)
    stage_features(wh, stale)
    feats = compute_features(read_sensor_logs(spark, small_root),
                             read_vibration_readings(spark, small_root))
    staged = stage_features(wh, feats)
    table = spark.table("staging_reload_test")
    assert table.where(F.col("equipment_id") == "GONE-1").count() == 0
    assert table.count() == staged == feats.count()


def test_incremental_refresh_agrees_with_full_refresh_on_touched_machines(spark, small_root):
    since = "2026-06-21"
    inc = warehouse.incremental_refresh_machines(spark, small_root, since=since)
    full = warehouse.refresh_features(spark, small_root)
    touched = {r.equipment_id for r in read_sensor_logs(spark, small_root)
               .where(F.col("file_date") >= since).select("equipment_id").distinct().collect()}
    touched |= {r.equipment_id for r in read_vibration_readings(spark, small_root)
                .where(F.col("file_date") >= since).select("equipment_id").distinct().collect()}
    touched.discard(None)
    pick = F.col("equipment_id").isin(sorted(touched))
    assert _keyed(inc.where(pick).collect()) == _keyed(full.where(pick).collect())
    target = read_feature_target(spark, small_root)
    assert (_keyed(inc.where(~pick).collect())
            == _keyed(target.where(~pick & F.col("equipment_id").isNotNull()).collect()))


def _land_in_waves(spark, small_root, folder):
    raw = read_sensor_logs(spark, small_root)
    dates = sorted(r.file_date for r in raw.select("file_date").distinct().collect())
    for i in range(0, len(dates), 10):
        (raw.where(F.col("file_date").isin(dates[i:i + 10])).repartition(3)
         .write.parquet(os.path.join(folder, f"wave={i}")))
        yield


def test_streaming_quarantine_routes_every_row_once(spark, small_root):
    quarantine = streams.streaming_quarantine(spark, small_root)
    assert compare(quarantine.collect(), quarantine.columns,
                   duckdb_result(load("quarantine_sensor_logs"), small_root)) is None


def test_refresh_from_landed_json_and_csv(spark, small_root, tmp_path):
    from rigsense.plans import landing
    logs_root, vib_root = str(tmp_path / "landing" / "logs"), str(tmp_path / "landing" / "vib")
    landing.land_log_records(read_sensor_logs(spark, small_root), logs_root)
    landing.land_vibration_rows(read_vibration_readings(spark, small_root), vib_root)
    result = warehouse.refresh_from_lake(spark, logs_root, vib_root, str(tmp_path / "wh"),
                                         seed_target=read_feature_target(spark, small_root))
    got = FeatureWarehouse(spark, str(tmp_path / "wh")).read_target()
    assert result.target_rows == got.count()
    assert compare(got.collect(), got.columns,
                   duckdb_result(load("refresh_features"), small_root)) is None


def test_empty_layers_read_cleanly(spark, tmp_path):
    from rigsense.sources import PartitionVersions
    from rigsense.streaming.batches import CommittedBatches
    with pytest.raises(FileNotFoundError):
        PartitionVersions(spark, str(tmp_path / "none"), "file_date").read()
    batches = CommittedBatches(spark, str(tmp_path / "batches"))
    assert batches.read("rows", schema=schemas.FEATURE_SCHEMA).count() == 0
    assert batches.write(0, {"rows": spark.range(3)})
    assert not batches.write(0, {"rows": spark.range(5)})
    assert batches.read("rows").count() == 3
