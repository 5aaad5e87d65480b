"""Jobs that take in raw files as they land, on small made-up files."""

import json
from datetime import date, datetime
from itertools import repeat

import pytest

from rigsense import schemas
from rigsense.plans.landing import land_sensor_logs_json, land_vibration_csv
from rigsense.plans.streams import ingest_landed_files, streaming_sensor_alerts
from rigsense.session import join_path
from rigsense.streaming.ingest import checked_readings, ingested_readings, merge_batch, rejected_readings

TEN = "2026-06-10T10:00:00Z"


def land(folder, day, name, lines):
    path = folder / f"date={day}"
    path.mkdir(parents=True, exist_ok=True)
    (path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")


def log(time, machine, temp, firmware="1"):
    return json.dumps({"timestamp": time, "equipment_id": machine, "metadata": {"firmware": firmware, "protocol": None},
                       "metrics": {"engine_temp_c": temp, "hydraulic_psi": None, "rpm": 5.0}})


@pytest.fixture
def folders(tmp_path):
    logs, vibration = tmp_path / "logs", tmp_path / "vibration"
    land(logs, "2026-06-11", "a.json", [log(TEN, "A", 80.0), log(TEN, "A", 81.0), log(TEN, " A", 80.0), log("junk", "A", 1.0)])
    land(vibration, "2026-06-10", "a.csv", ["timestamp,equipment_id,vibration_hz", f"{TEN},A,50.10", f"{TEN},A,",
                                            f"{TEN},A,ERR"])
    return logs, vibration


def test_copies_count_once_across_runs_and_late_files(spark, folders, tmp_path):
    logs, vibration = folders
    work = str(tmp_path / "work")
    ingest_landed_files(spark, str(logs), str(vibration), work)
    # The same reading again: written with an offset, from other firmware, landed earlier.
    land(logs, "2026-06-10", "b.json", [log("2026-06-10T17:00:00+07:00", "A", 80.0, "2")])
    land(vibration, "2026-06-12", "b.csv", ["timestamp,equipment_id,vibration_hz", f"{TEN},A,50.1"])
    rows = ingest_landed_files(spark, str(logs), str(vibration), work, files_per_batch=1).collect()
    got = {(r.feed, r.equipment_id, r.engine_temp, r.vibration_hz): (r.first_landed, r.copies) for r in rows}
    assert len(rows) == 5 and got == {
        ("log", "A", 80.0, None): (date(2026, 6, 10), 2), ("log", "A", 81.0, None): (date(2026, 6, 11), 1),
        ("log", " A", 80.0, None): (date(2026, 6, 11), 1), ("vibration", "A", None, 50.1): (date(2026, 6, 10), 2),
        ("vibration", "A", None, None): (date(2026, 6, 10), 1)}
    rejected = rejected_readings(spark, join_path(work, "out")).collect()
    assert sorted((r.time_text, r.vibration_text, r.reason) for r in rejected if r.feed == "vibration") == [
        (TEN, "ERR", "bad_value")]
    assert [(r.time_text, r.reason) for r in rejected if r.feed == "log"] == [("junk", "bad_time")]


def test_a_replayed_batch_is_merged_once(spark, tmp_path):
    logs = spark.createDataFrame([(TEN, "A", None, (80.0, None, None), "2026-06-10")], schemas.SENSOR_LOGS_SCHEMA)
    none = spark.createDataFrame([], schemas.VIBRATION_READINGS_SCHEMA)
    merge, rows = merge_batch(str(tmp_path)), checked_readings(logs, none)
    for batch_id in (0, 0, 1, 1):
        merge(rows, batch_id)
    assert [r.copies for r in ingested_readings(spark, str(tmp_path)).collect()] == [2]
    assert rejected_readings(spark, str(tmp_path)).count() == 0


def test_a_late_reading_withdraws_an_alert(spark, folders, tmp_path):
    logs, vibration = folders
    start = datetime(2026, 6, 1)
    history = spark.createDataFrame(
        [("A", (start, start), t, None, None, 50.0, None, None) for t in (69.0, 70.0, 71.0, float("nan"))],
        schemas.FEATURE_SCHEMA)

    def alerts():
        rows = streaming_sensor_alerts(spark, str(logs), str(vibration), history, str(tmp_path / "work")).collect()
        return [(r.equipment_id, r.metric, r.value, r.baseline_mean, r.z_score) for r in rows]
    assert alerts() == [("A", "temp", 80.5, 70.0, 10.5)]  # vibration never varied, so it has no score
    land(logs, "2026-06-12", "b.json", [log("2026-06-10T10:59:59Z", "A", 49.0)])
    assert alerts() == []


def test_compressed_files_are_landed_and_taken_in(spark, small_root, tmp_path):
    logs, vibration = str(tmp_path / "l"), str(tmp_path / "v")
    landed = [land_sensor_logs_json(spark, small_root, logs), land_vibration_csv(spark, small_root, vibration)]
    assert all(name.endswith(".gz") for rows in landed for name in rows.inputFiles())
    rows = ingest_landed_files(spark, logs, vibration, str(tmp_path / "work")).groupBy("feed").sum("copies").collect()
    assert {r[0] for r in rows} == {"log", "vibration"}
    rejected = rejected_readings(spark, join_path(str(tmp_path / "work"), "out")).count()
    assert sum(r[1] for r in rows) + rejected == sum(rows.count() for rows in landed)
