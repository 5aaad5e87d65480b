"""The monitoring run on small made-up feature hours."""

from datetime import date, datetime, timedelta

from rigsense import schemas
from rigsense.plans.warehouse import FeatureWarehouse, newly_flagged, refresh_and_report, weekly_trend

MONDAY = datetime(2026, 6, 8)


def hour(machine, start, temp, flagged):
    return (machine, (start, start + timedelta(hours=1)), temp, None, None, float("nan"), None, flagged)


def test_weekly_trend_counts_repeated_hours_once(spark):
    rows = weekly_trend(spark.createDataFrame([
        hour("A", MONDAY - timedelta(hours=1), 10.0, None), hour("A", MONDAY, 20.0, False), hour("A", MONDAY, 40.0, True),
        hour("A", MONDAY + timedelta(days=14), None, None), hour("A", MONDAY + timedelta(days=21), 1.0, None),
        hour(None, MONDAY, 5.0, True)], schemas.FEATURE_SCHEMA)).collect()
    got = {r.week_start: (r.hours, r.flagged_hours, r.mean_temp, r.mean_vib, r.previous_temp) for r in rows}
    assert got == {date(2026, 6, 1): (1, 0, 10.0, None, None), date(2026, 6, 8): (1, 1, 30.0, None, 10.0),
                   date(2026, 6, 22): (1, 0, None, None, 30.0), date(2026, 6, 29): (1, 0, 1.0, None, None)}


def test_newly_flagged_tells_absent_from_unflagged(spark):
    later = MONDAY + timedelta(hours=1)
    new = spark.createDataFrame([hour("A", MONDAY, 1.0, True), hour("A", later, 1.0, True), hour("B", MONDAY, 1.0, True),
                                 hour("C", MONDAY, 1.0, False)], schemas.FEATURE_SCHEMA)
    old = spark.createDataFrame([hour("A", MONDAY, 1.0, None), hour("A", later, 1.0, True)], schemas.FEATURE_SCHEMA)
    assert {(r.equipment_id, r.previously) for r in newly_flagged(new, old).collect()} == {("A", "unflagged"), ("B", "absent")}


def test_running_again_returns_the_same_report(spark, small_root, tmp_path):
    first = refresh_and_report(spark, small_root, str(tmp_path)).collect()
    alerts = FeatureWarehouse(spark, str(tmp_path)).alerts
    assert alerts.read().count() > 0
    assert set(refresh_and_report(spark, small_root, str(tmp_path)).collect()) == set(first)
    assert alerts.read().count() == 0
