"""Operators behind the drift, repair, pairing and change reports, on hand-written rows."""

import json
import random
from datetime import datetime, timedelta

from rigsense.operators.changes import apply_changes, assert_same_rows, row_changes
from rigsense.operators.drift import slow_drifts
from rigsense.operators.fields import field_drift
from rigsense.operators.latest import with_latest_before
from rigsense.plans.maintenance import under_repair

DAY = datetime(2026, 6, 1)


def hour(n):
    return DAY + timedelta(hours=n)


def test_hours_under_repair(spark):
    hours = spark.createDataFrame([(m, hour(h)) for m in "AB" for h in range(8)], "equipment_id string, window_start timestamp")
    orders = [("A", hour(1), hour(2)), ("A", hour(1.5), hour(1.6)),      # one inside the other
              ("A", hour(4), hour(4)), ("A", hour(5), hour(3)),          # no time at all
              ("A", hour(6.5), None), (None, hour(0), None), ("a", hour(0), None)]
    events = spark.createDataFrame(orders, "equipment_id string, opened_at timestamp, closed_at timestamp")
    found = {(r[0], r[1]) for r in under_repair(hours, events).where("under_repair").collect()}
    assert found == {("A", hour(1)), ("A", hour(6)), ("A", hour(7))}
    assert under_repair(hours, events.limit(0)).where("not under_repair").count() == 16


def plain_drifts(scores, slack, limit):
    found = []
    for direction, sign in (("up", 1), ("down", -1)):
        score, run = 0.0, []
        for t, z in [*scores, (None, None)]:
            score = max(0.0, score + sign * z - slack) if t is not None else 0.0
            if score > 1e-9:
                run.append((t, score))
            else:
                if run and max(s for _, s in run) > limit:
                    found.append((direction, run[0][0], next(t for t, s in run if s > limit), run[-1][0], len(run)))
                run = []
    return sorted(found)


def test_slow_drifts_equal_a_plain_loop(spark):
    rng = random.Random(3)
    series = {k: [(n, rng.gauss(0.4 * rng.choice([-1, 1]) if n % 40 < 20 else 0.5, 1)) for n in range(150)] for k in range(12)}
    rows = [(k, t, z) for k, values in series.items() for t, z in values] + [(0, 500, None)]
    rng.shuffle(rows)
    got = slow_drifts(spark.createDataFrame(rows, "k int, t int, z double"), ["k"], "t", "z", 0.5, 4.0).collect()
    for k, values in series.items():
        assert sorted(tuple(r)[1:6] for r in got if r["k"] == k) == plain_drifts(values, 0.5, 4.0)
    assert len(got) > 10


def test_latest_earlier_reading_with_one_busy_machine(spark):
    rng = random.Random(4)
    def times(n, span):
        return [("busy" if rng.random() < 0.4 else f"m{rng.randrange(5)}", rng.randrange(span)) for _ in range(n)]
    logs = times(800, 20_000) + [(None, 5), ("busy", None)]
    seen = {key: float(n) for n, key in enumerate(times(900, 20_000))}
    at = "k string, t long"
    rows = spark.createDataFrame(logs, at).selectExpr("k", "timestamp_seconds(t) t")
    others = spark.createDataFrame([(*key, v) for key, v in seen.items()] + [(None, 4, 1.0)], f"{at}, v double").selectExpr(
        "k", "timestamp_seconds(t) t", "v")
    got = with_latest_before(rows, others, "k", "t", ["v"], 60, "seen").selectExpr("k", "unix_seconds(t) t", "v").collect()
    want = []
    for k, t in logs:
        near = [s for m, s in seen if t is not None and m == k and t - 60 <= s <= t]
        want.append((k, t, seen[k, max(near)] if near else None))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_changes_lead_from_one_version_to_the_other(spark):
    nan = float("nan")
    old = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", nan), ("c", 3.0), ("d", None), ("d", None)], "k string, x double")
    new = spark.createDataFrame([("a", 1.0), ("b", nan), ("b", nan), ("d", 4.0), ("d", None), ("e", 5.0)], "k string, x double")
    changes = row_changes(old, new, ["k"])
    assert sorted(map(str, changes.selectExpr("change", "k", "cast(x as string) x").collect())) == sorted(
        f"Row(change='{c}', k='{k}', x={x!r})" for c, k, x in [
            ("update_before", "a", "1.0"), ("update_after", "b", "NaN"), ("delete", "c", "3.0"), ("update_before", "d", None),
            ("update_after", "d", "4.0"), ("insert", "e", "5.0")])
    assert_same_rows(apply_changes(old, changes), new)
    assert row_changes(old, old, ["k"]).count() == 0


def test_field_drift(spark):
    good = {"timestamp": "t", "equipment_id": "M1", "metadata": {"firmware": "1", "protocol": None},
            "metrics": {"engine_temp_c": 80, "hydraulic_psi": 1.25, "rpm": None}}
    renamed = good | {"equipment_id": "M2", "metrics": {"engine_temp_c": "80", "hydraulic_psi": 1e3, "engine_rpm": None},
                      "gps": {"lat": 1.5, "tags": []}}
    rows = [("2026-06-01", json.dumps(r)) for r in (good, good, renamed, renamed, good | {"metadata": None})] + [("2026-06-02", "{")]
    got = field_drift(spark.createDataFrame(rows, "file_date string, record string")).collect()
    first = {(r["field"], r["finding"]): (r["records"], r["machines"]) for r in got if r["file_date"] == "2026-06-01"}
    assert first == {("metrics.engine_temp_c", "retyped"): (2, 1), ("metrics.rpm", "missing"): (2, 1),
                     ("metrics.engine_rpm", "unknown"): (2, 1), ("gps.lat", "unknown"): (2, 1), ("gps.tags", "unknown"): (2, 1),
                     ("metadata.firmware", "missing"): (1, 1), ("metadata.protocol", "missing"): (1, 1)}
    assert {(r["finding"], r["records"], r["machines"]) for r in got if r["file_date"] == "2026-06-02"} == {("missing", 1, 0)}
