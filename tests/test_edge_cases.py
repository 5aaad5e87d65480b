"""Rows and tables at the edges of what the jobs expect; all readings are made up."""

import pytest

from rigsense import schemas
from rigsense.plans import features, fleet, landing, quality, streams
from rigsense.plans.warehouse import FeatureWarehouse, compute_features, merge_into_target, stage_features
from rigsense.session import list_dir, read_marker, write_marker
from rigsense.sources import read_sensor_logs, read_vibration_readings

DAY = "2026-06-01"


def log(time, machine, temp=80.0):
    return time, machine, ("1.0", "mqtt"), (temp, 2000.0, 900.0), DAY


def write_root(spark, root, logs, vibration, files=1):
    """A lake root whose feeds are folders of part files."""
    spark.createDataFrame(logs, schemas.SENSOR_LOGS_SCHEMA).repartition(files).write.parquet(f"{root}/sensor_logs.parquet")
    (spark.createDataFrame(vibration, schemas.VIBRATION_READINGS_SCHEMA).repartition(files)
     .write.parquet(f"{root}/vibration_readings.parquet"))
    return str(root)


GOOD_LOGS = [log(f"{DAY}T0{n % 5}:00:0{n}Z", f"M{n % 2}", 80.0 + n) for n in range(9)]
GOOD_VIBRATION = [(f"{DAY}T0{n % 5}:00:0{n}Z", f"M{n % 2}", f"{50 + n}.25", DAY) for n in range(9)]


@pytest.fixture
def root(spark, tmp_path):
    return write_root(spark, tmp_path / "lake", GOOD_LOGS, GOOD_VIBRATION, files=3)


def test_feeds_without_bad_rows_give_an_empty_quarantine(spark, root, tmp_path):
    assert quality.quarantine_sensor_logs(spark, root, str(tmp_path / "q")).count() == 0
    assert quality.quarantine_vibration_readings(spark, root).count() == 0
    assert quality.read_clean(spark, str(tmp_path / "q"), schemas.SENSOR_LOGS_SCHEMA).count() == 9


def test_feeds_without_rows_or_times(spark, tmp_path):
    empty = write_root(spark, tmp_path / "empty", [], [])
    junk = write_root(spark, tmp_path / "junk", [log("N/A", "M")], [(None, "M", "1.0", DAY)])
    for lake in (empty, junk):
        assert landing.land_sensor_logs_json(spark, lake).count() == 0
        assert landing.land_vibration_csv(spark, lake).count() == 0
    assert landing.compact_raw_to_parquet(spark, empty).count() == 0
    assert landing.compact_raw_to_parquet(spark, junk).count() == 2


def test_days_before_1970(spark, tmp_path):
    lake = write_root(spark, tmp_path / "lake", [log("1970-01-01T00:00:00+07:00", "M")], [])
    spark.createDataFrame([("M", 1, "drill", "X", "S", None, None)], schemas.EQUIPMENT_SCHEMA).write.parquet(f"{lake}/equipment.parquet")
    assert str(fleet.site_daily_activity(spark, lake).first()["day"]) == "1969-12-31"


def test_streams_read_folders_and_ignore_other_files(spark, root):
    spark.createDataFrame(GOOD_LOGS, schemas.SENSOR_LOGS_SCHEMA).write.parquet(f"{root}/sensor_logs_old.parquet")
    batch = sorted(features.hourly_log_means(spark, root).collect())
    assert sorted(streams.streaming_hourly_log_means(spark, root, files_per_batch=1).collect()) == batch
    assert streams.streaming_hourly_vibration_mean(spark, root).count() == features.hourly_vibration_mean(spark, root).count()
    assert streams.streaming_quarantine(spark, root).count() == 0


def test_warehouses_do_not_share_rows(spark, root, tmp_path):
    rows = compute_features(read_sensor_logs(spark, root), read_vibration_readings(spark, root))
    first, second = (FeatureWarehouse(spark, str(tmp_path / name)) for name in "ab")
    for warehouse, machine in ((first, "M0"), (second, "M1")):
        warehouse.seed_target(rows.limit(0))
        stage_features(warehouse, rows.where(f"equipment_id = '{machine}'"))
    for warehouse, machine in ((first, "M0"), (second, "M1")):
        merge_into_target(warehouse, warehouse.read_staging())
        for table in (warehouse.staging_table, warehouse.target_table):
            assert {r["equipment_id"] for r in spark.table(table).collect()} == {machine}


def test_second_feature_run_replaces_the_first(spark, root, tmp_path):
    other = write_root(spark, tmp_path / "other", GOOD_LOGS[:1], [])
    path = str(tmp_path / "curated")
    assert features.equipment_features(spark, root, path).count() > 1
    assert features.equipment_features(spark, other, path).count() == 1


def test_markers_are_whole_and_listed(spark, tmp_path):
    write_marker(spark, f"{tmp_path}/m/one", "text é")
    assert read_marker(spark, f"{tmp_path}/m/one") == "text é"
    assert list_dir(spark, f"{tmp_path}/m") == ["one"]
    assert read_marker(spark, f"{tmp_path}/m/two") is None
