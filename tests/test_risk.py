"""Failure risk on small made-up machines, orders and temperatures."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from rigsense.plans.risk import daily_temperatures, machine_days, score_risk
from rigsense.sources import read_equipment, read_maintenance_events, read_sensor_logs

START = datetime(2026, 6, 1)
EVENTS = "equipment_id string, opened_at timestamp, failure_code string"
TEMPERATURES = "equipment_id string, day date, temp_sum decimal(38,9), temps bigint"


def scores(machines, events, temperatures, first="2026-06-15", last="2026-06-20"):
    rows = score_risk(machine_days(machines, events, temperatures, first, last)).collect()
    return {(r.equipment_id, r.day): r for r in rows}


def test_failures_and_heat_raise_the_risk(spark):
    machines = spark.createDataFrame([(m,) for m in ("often", "never", "hot", "mute")], "equipment_id string")
    # "often" fails every fourth day; "hot" fails two days after each hot spell.
    failures = [("often", START + timedelta(days=d), "BEARING") for d in range(0, 16, 4)]
    failures += [("hot", START + timedelta(days=d), "COOLING") for d in (6, 12)]
    failures += [("OFTEN", START, "BEARING"), (None, START, "BEARING"), ("never", START, None)]
    heat = [(m, (START + timedelta(days=d)).date(), Decimal(120 if m == "hot" and d in (4, 10, 15) else 80), 1)
            for m in ("often", "never", "hot") for d in range(20)]
    got = scores(machines, spark.createDataFrame(failures, EVENTS), spark.createDataFrame(heat, TEMPERATURES))
    assert len(got) == 4 * 20 and all(0 <= r.risk <= 1 for r in got.values())
    day = date(2026, 6, 17)
    assert got["hot", day].state == "hot" and got["mute", day].state == "silent"
    assert got["often", day].risk > got["never", day].risk
    assert got["hot", day].risk > got["hot", date(2026, 6, 15)].risk
    assert [got["hot", date(2026, 6, d)].failed_soon for d in (10, 11, 13, 14)] == [False, True, True, False]


def test_later_rows_do_not_change_a_score(spark, odd_root):
    machines, events = read_equipment(spark, odd_root), read_maintenance_events(spark, odd_root)
    logs, day = read_sensor_logs(spark, odd_root), "2026-06-18"
    full = scores(machines, events, daily_temperatures(logs))
    known = scores(machines, events.where(F.col("opened_at") < day), daily_temperatures(logs.where(F.col("file_date") < day)))
    at = [key for key in full if str(key[1]) <= day]
    assert len(at) > 31 and [full[k].risk for k in at] == [known[k].risk for k in at]


def test_without_orders_or_readings(spark):
    machines = spark.createDataFrame([("A",)], "equipment_id string")
    got = scores(machines, spark.createDataFrame([], EVENTS), spark.createDataFrame([], TEMPERATURES))
    assert len(got) == 6 and all(0 < r.risk < 1 and not r.failed_soon for r in got.values())
