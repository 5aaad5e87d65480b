"""Sessions, gaps and sketches checked against brute-force answers computed
in plain Python on rows the tests build.  The readings are made up."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rigsense.operators.sessions import hour_gaps, sessionize
from rigsense.plans import sketches
from rigsense.plans.catalog import JOBS

T0 = datetime(2026, 6, 1, 22, 0, 0)


def brute_sessions(rows, max_gap=600):
    """rows: (id, datetime, value) -> {(id, start): (end, n, mean)}."""
    out = {}
    by_id = {}
    for i, t, v in rows:
        if i is None or t is None:
            continue
        by_id.setdefault(i, []).append((t, v))
    for i, items in by_id.items():
        items.sort(key=lambda x: x[0])
        cur = []
        for t, v in items:
            if cur and (t - cur[-1][0]).total_seconds() > max_gap:
                out[(i, cur[0][0])] = cur
                cur = []
            cur.append((t, v))
        out[(i, cur[0][0])] = cur
    result = {}
    for key, items in out.items():
        vals = [v for _, v in items if v is not None]
        result[key] = (items[-1][0], len(items), sum(vals) / len(vals) if vals else None)
    return result


def _random_rows():
    rnd = random.Random(7)
    rows = []
    for machine in ["A", "B", "hot"]:
        t = T0
        n = 3000 if machine == "hot" else 300
        for _ in range(n):
            step = rnd.choice([0, 1, 30, 60, 60, 60, 599, 600, 601, 3600, 90000])
            t = t + timedelta(seconds=step)
            v = None if rnd.random() < 0.1 else round(rnd.uniform(70, 100), 2)
            rows.append((machine, t, v))
    rows.append((None, T0, 1.0))
    rows.append(("A", None, 1.0))
    rnd.shuffle(rows)
    return rows


def test_sessions_match_brute_force(spark):
    rows = _random_rows()
    df = spark.createDataFrame(rows, "equipment_id string, event_time timestamp, temp double")
    got = {(r.equipment_id, r.session_start): (r.session_end, r.readings, r.mean_value)
           for r in sessionize(df.repartition(5), "equipment_id", "event_time", "temp").collect()}
    want = brute_sessions(rows)
    assert set(got) == set(want)
    for key, (end, n, mean) in want.items():
        g_end, g_n, g_mean = got[key]
        assert g_end == end and g_n == n
        assert (g_mean is None and mean is None) or g_mean == pytest.approx(mean)


def test_sessions_across_midnight_stay_one_session(spark):
    rows = [("A", datetime(2026, 6, 1, 23, 58) + timedelta(minutes=i), 80.0) for i in range(5)]
    df = spark.createDataFrame(rows, "equipment_id string, event_time timestamp, temp double")
    out = sessionize(df, "equipment_id", "event_time", "temp").collect()
    assert len(out) == 1 and out[0].readings == 5


def test_gaps_between_reported_hours(spark):
    hours = [("A", datetime(2026, 6, 1, h)) for h in (0, 1, 4, 5, 9)] + [("B", datetime(2026, 6, 1, 3))]
    df = spark.createDataFrame(hours, "equipment_id string, window_start timestamp")
    got = sorted((r.equipment_id, r.gap_start.hour, r.gap_end.hour, r.missing_hours)
                 for r in hour_gaps(df, "equipment_id", "window_start").collect())
    assert got == [("A", 2, 4, 2), ("A", 6, 9, 3)]


def test_episodes_group_consecutive_flagged_hours(spark, small_root):
    episodes = JOBS["anomaly_episodes"](spark, small_root).collect()
    flagged = JOBS["temperature_anomaly_hours"](spark, small_root).collect()
    assert sum(e.hours for e in episodes) == len(flagged)
    for e in episodes:
        assert (e.episode_end - e.episode_start) == timedelta(hours=e.hours)


def _exact_ranks_ok(values, q, got, tol=0.01):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - q * n) <= tol * n + 1 for r in ranks)


def test_approx_quantiles_are_within_rank_tolerance(spark, small_root):
    from rigsense.sources import log_readings
    rows = (log_readings(spark, small_root)
            .where(F.col("equipment_id").isNotNull() & F.col("event_time").isNotNull()
                   & F.col("engine_temp").isNotNull())
            .select("equipment_id", "engine_temp").collect())
    by_id = {}
    for r in rows:
        by_id.setdefault(r.equipment_id, []).append(r.engine_temp)
    result = sketches.approx_temperature_quantiles(spark, small_root).collect()
    assert {r.equipment_id for r in result} == set(by_id)
    for r in result:
        vals = by_id[r.equipment_id]
        assert r.n == len(vals)
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _exact_ranks_ok(vals, q, got), (r.equipment_id, q)


def test_approx_vibration_percentiles_within_rank_tolerance(spark, small_root):
    from rigsense.functions import utc_date
    from rigsense.sources import vibration_readings
    rows = (vibration_readings(spark, small_root)
            .where(F.col("equipment_id").isNotNull() & F.col("event_time").isNotNull()
                   & F.col("vibration_hz").isNotNull())
            .select("equipment_id", utc_date("event_time").alias("day"), "vibration_hz").collect())
    groups = {}
    for r in rows:
        groups.setdefault((r.equipment_id, r.day), []).append(r.vibration_hz)
    result = sketches.approx_vibration_percentiles(spark, small_root).collect()
    assert len(result) == len(groups)
    for r in result:
        vals = groups[(r.equipment_id, r.day)]
        assert r.n == len(vals)
        assert _exact_ranks_ok(vals, 0.5, r.p50) and _exact_ranks_ok(vals, 0.95, r.p95)


def test_approx_active_machines_close_to_exact(spark, odd_root):
    from rigsense.functions import utc_date
    from rigsense.sources import log_readings, vibration_readings
    exact = {}
    for feed, df in (("log", log_readings(spark, odd_root)),
                     ("vibration", vibration_readings(spark, odd_root))):
        rows = (df.where(F.col("equipment_id").isNotNull() & F.col("event_time").isNotNull())
                .groupBy(utc_date("event_time").alias("day"))
                .agg(F.countDistinct("equipment_id").alias("m"), F.count(F.lit(1)).alias("n"))
                .collect())
        for r in rows:
            exact[(feed, r.day)] = (r.m, r.n)
    got = sketches.approx_active_machines_per_day(spark, odd_root).collect()
    assert {(r.feed, r.day) for r in got} == set(exact)
    for r in got:
        m, n = exact[(r.feed, r.day)]
        assert r.rows == n
        assert abs(r.machines - m) <= 0.05 * m
