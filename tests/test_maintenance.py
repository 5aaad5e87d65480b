"""Maintenance reports on small made-up failures and feature hours."""

from datetime import date, datetime, timedelta

import pytest

from rigsense.plans.maintenance import reliability_by_week, threshold_backtest, warning_lead_times

OPENED = datetime(2026, 6, 10, 12)  # a Wednesday
EVENTS = ("event_no bigint, equipment_id string, opened_at timestamp, closed_at timestamp, failure_code string")
HOURS = ("equipment_id string, window_start timestamp, z_score_temp double, is_temp_anomaly boolean, "
         "z_score_vib double, is_vib_anomaly boolean")
TARGET = "equipment_id string, time_window struct<start: timestamp, end: timestamp>"


def before(hours):
    return OPENED - timedelta(hours=hours)


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame([
        (1, "A", OPENED, None, "BEARING"), (2, "A", OPENED, None, "BEARING"), (3, None, OPENED, None, "COOLING"),
        (4, "a", OPENED, None, "COOLING"), (5, "A", before(50), None, None)], EVENTS)


@pytest.fixture(scope="module")
def hours(spark):
    return spark.createDataFrame([
        ("A", before(73), 9.0, True, None, None),  # starts too early
        ("A", before(72), 1.0, False, 2.6, True),  # the first hour that counts
        ("A", before(1), 2.2, True, None, None),  # ends as the failure opens
        ("A", before(0), 9.0, True, 9.0, True)], HOURS)  # after it


def test_lookback_takes_hours_that_start_and_end_within_it(events, hours):
    rows = {r.event_no: r for r in warning_lead_times(events, hours).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    for n in (1, 2):  # an order entered twice keeps both rows
        assert rows[n][4:] == (2, before(1), before(72), 71.0)
    for n in (3, 4):  # no id, and an id in another case
        assert rows[n][4:] == (0, None, None, None)


def test_backtest_counts(events, hours):
    rows = {(r.metric, r.threshold): tuple(r)[2:] for r in threshold_backtest(events, hours).collect()}
    assert len(rows) == 8
    assert rows["temp", 2.0] == (3, 1, 2, 2, 1 / 3, 1.0)
    assert rows["temp", 2.5] == (2, 0, 2, 0, 0.0, 0.0)
    assert rows["vib", 2.5] == (2, 1, 2, 2, 0.5, 1.0)


def test_backtest_of_nothing_still_has_every_threshold(spark):
    rows = threshold_backtest(spark.createDataFrame([], EVENTS), spark.createDataFrame([], HOURS)).collect()
    assert len(rows) == 8 and all(tuple(r)[2:] == (0, 0, 0, 0, None, None) for r in rows)


def test_downtime_counts_once_and_splits_at_monday(spark):
    sunday = datetime(2026, 6, 14, 22)
    events = spark.createDataFrame([
        (1, "A", sunday, sunday + timedelta(hours=3), "BEARING"),
        (2, "A", sunday + timedelta(hours=1), sunday + timedelta(hours=2), "BEARING"),  # inside the first
        (3, "B", sunday, sunday - timedelta(hours=1), "COOLING"),  # closed before it opened
        (4, "B", sunday + timedelta(hours=3), None, "COOLING"),  # open until the latest time known
        (5, "B", sunday + timedelta(hours=3, minutes=30), None, None),
        (6, "unknown", sunday, None, "COOLING")], EVENTS)
    registry = spark.createDataFrame([("A", "S1"), ("B", None)], "equipment_id string, site_id string")
    target = spark.createDataFrame([("A", (sunday, None)), ("A", (sunday, None)), ("x", (sunday, None))], TARGET)
    rows = {(r.site_id, r.week_start): tuple(r)[2:] for r in reliability_by_week(events, target, registry).collect()}
    first, second = date(2026, 6, 8), date(2026, 6, 15)
    assert rows == {("S1", first): (1 + 1, 1, 2.0, 1), ("S1", second): (0, 1, 1.0, 0),
                    (None, first): (1, 0, 0.0, 0), (None, second): (1, 1, 0.5, 0)}
