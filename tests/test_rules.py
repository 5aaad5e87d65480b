"""Semantic rules of the feature job, each on a few rows built here.

All readings below are made up for the tests.
"""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rigsense import schemas
from rigsense.operators import build_features, forward_fill
from rigsense.plans.anomalies import temp_vibration_correlation
from rigsense.sources import scan_sensor_logs, scan_vibration_readings
from tests.compare import compare

T0 = datetime(2026, 6, 1)


def iso(hours: float = 0, seconds: int = 0) -> str:
    return (T0 + timedelta(hours=hours, seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%SZ")


def logs(spark, rows):
    """rows: (id, time text, temp, psi, rpm)."""
    data = [(t, i, ("v1", "p"), (temp, psi, rpm), "2026-06-01") for i, t, temp, psi, rpm in rows]
    return scan_sensor_logs(spark.createDataFrame(data, schemas.SENSOR_LOGS_SCHEMA))


def vib(spark, rows):
    """rows: (id, time text, value text)."""
    data = [(t, i, v, "2026-06-01") for i, t, v in rows]
    return scan_vibration_readings(spark.createDataFrame(data, schemas.VIBRATION_READINGS_SCHEMA))


def no_vib(spark):
    return vib(spark, [])


def hourly_temps(spark, temps, machine="EXC-000001"):
    return logs(spark, [(machine, iso(h), t, 3000.0, 1800.0) for h, t in enumerate(temps)])


def features(spark, log_df, vib_df, **kw):
    return build_features(log_df, vib_df, **kw).orderBy("equipment_id", "window_start").collect()


def test_means_skip_nulls_and_all_null_hour_keeps_its_row(spark):
    rows = features(spark, logs(spark, [("A", iso(0, 1), 80.0, None, None),
                                        ("A", iso(0, 2), None, None, None),
                                        ("A", iso(0, 3), 90.0, None, None),
                                        ("B", iso(0, 1), None, None, None)]), no_vib(spark))
    by_id = {r.equipment_id: r for r in rows}
    assert by_id["A"].avg_temp == 85.0
    assert by_id["B"].avg_temp is None


def test_buckets_are_half_open_and_rows_without_time_drop(spark):
    df = logs(spark, [("A", "2026-06-01T00:59:59Z", 80.0, 1.0, 1.0),
                      ("A", "2026-06-01T01:00:00Z", 80.0, 1.0, 1.0),
                      ("A", None, 80.0, 1.0, 1.0)])
    rows = features(spark, df, no_vib(spark))
    assert [r.window_start.hour for r in rows] == [0, 1]


def test_hours_seen_by_either_feed_only(spark):
    lg = logs(spark, [("A", iso(0), 80.0, 1.0, 1.0), ("A", iso(3), 81.0, 1.0, 1.0)])
    vb = vib(spark, [("A", iso(1), "50.00"), ("A", iso(3), "51.00")])
    assert [r.window_start.hour for r in features(spark, lg, vb)] == [0, 1, 3]


def test_forward_fill_carries_last_value_and_keeps_leading_nulls(spark):
    df = spark.createDataFrame(
        [("A", 0, None), ("A", 1, 80.0), ("A", 2, None), ("A", 3, None), ("A", 4, 90.0),
         ("B", 0, None), ("B", 1, 70.0)], "id string, t int, v double")
    out = forward_fill(df, ["id"], "t", ["v"]).orderBy("id", "t").collect()
    assert [r.v for r in out] == [None, 80.0, 80.0, 80.0, 90.0, None, 70.0]


def test_forward_fill_is_idempotent(spark):
    df = spark.createDataFrame([("A", i, None if i % 3 else float(i)) for i in range(12)],
                               "id string, t int, v double")
    once = forward_fill(df, ["id"], "t", ["v"])
    twice = forward_fill(once, ["id"], "t", ["v"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_scores_use_filled_values(spark):
    lg = hourly_temps(spark, [80.0] * 8 + [170.0])
    lg = lg.unionByName(logs(spark, [("EXC-000001", iso(9), None, 3000.0, 1800.0)]))
    rows = features(spark, lg, no_vib(spark))
    assert rows[-1].avg_temp == 170.0
    for r in rows[-2:]:
        assert r.z_score_temp == pytest.approx(1.897367, abs=1e-6)
        assert r.is_temp_anomaly is False


def test_hot_hour_is_flagged_and_baseline_includes_it(spark):
    rows = features(spark, hourly_temps(spark, [80.0] * 9 + [170.0]), no_vib(spark))
    assert rows[-1].z_score_temp == pytest.approx(2.846050, abs=1e-6)
    assert rows[-1].is_temp_anomaly is True
    assert all(r.z_score_temp == pytest.approx(0.316228, abs=1e-6) for r in rows[:-1])


def test_cold_hour_is_flagged(spark):
    rows = features(spark, hourly_temps(spark, [80.0] * 9 + [-10.0]), no_vib(spark))
    assert rows[-1].z_score_temp == pytest.approx(2.846050, abs=1e-6)
    assert rows[-1].is_temp_anomaly is True


def test_exactly_two_is_not_flagged(spark):
    lg = hourly_temps(spark, [82.0, 78.0] + [80.0] * 7).coalesce(1)
    rows = features(spark, lg, no_vib(spark))
    assert rows[0].z_score_temp == pytest.approx(2.0, abs=1e-12)
    assert rows[0].is_temp_anomaly is False


def test_null_temperature_and_single_hour_have_no_score(spark):
    rows = features(spark, hourly_temps(spark, [None, 80.0, 90.0]), no_vib(spark))
    assert rows[0].z_score_temp is None and rows[0].is_temp_anomaly is None
    assert rows[1].z_score_temp == pytest.approx(0.707107, abs=1e-6)
    single = features(spark, hourly_temps(spark, [80.0]), no_vib(spark))
    assert single[0].z_score_temp is None and single[0].is_temp_anomaly is None


@pytest.mark.parametrize("n_normal,z,flag", [(4, 1.788854, False), (5, 2.041241, True)])
def test_few_hours_bound_the_score(spark, n_normal, z, flag):
    rows = features(spark, hourly_temps(spark, [80.0] * n_normal + [170.0]), no_vib(spark))
    assert rows[-1].z_score_temp == pytest.approx(z, abs=1e-6)
    assert rows[-1].is_temp_anomaly is flag


def test_constant_series_has_no_score(spark):
    rows = features(spark, hourly_temps(spark, [80.0] * 3), no_vib(spark))
    assert all(r.z_score_temp is None for r in rows)


def test_stuck_sensor_with_uneven_hours_has_no_score(spark):
    # Three readings in one hour and one in each of nine others, all 0.1.
    data = [("S", iso(0, s), 0.1, 1.0, 1.0) for s in (1, 2, 3)]
    data += [("S", iso(h), 0.1, 1.0, 1.0) for h in range(1, 10)]
    rows = features(spark, logs(spark, data), no_vib(spark), min_stddev=1e-9)
    assert all(r.z_score_temp is None for r in rows)


def test_nan_reading_counts_as_missing(spark):
    rows = features(spark, logs(spark, [("A", iso(0, 1), 80.0, 1.0, 1.0),
                                        ("A", iso(0, 2), float("nan"), 1.0, 1.0),
                                        ("A", iso(0, 3), 90.0, 1.0, 1.0)]), no_vib(spark))
    assert rows[0].avg_temp == 85.0


def test_null_ids_of_the_two_feeds_stay_apart(spark):
    rows = features(spark, logs(spark, [(None, iso(0), 80.0, 1.0, 1.0)]),
                    vib(spark, [(None, iso(0), "50.00")]))
    assert len(rows) == 2
    assert sorted((r.avg_temp is None, r.avg_vib is None) for r in rows) == [(False, True),
                                                                             (True, False)]


def test_vibration_text_counts_only_as_plain_decimal(spark):
    vb = vib(spark, [("A", iso(0, s), v) for s, v in
                     enumerate(["50.00", "", None, "NaN", "51,20", "ERR", "-2", "1e3", " 5"])])
    rows = features(spark, logs(spark, []), vb)
    assert rows[0].avg_vib == pytest.approx((50.0 - 2.0) / 2)


def test_time_shapes(spark):
    texts = ["2026-06-01T18:17:00Z", "2026-06-03T04:01:00+07:00", "2026-06-04 12:03:00",
             "03/06/2026 14:05:00", "2026-06-1T7:5:0Z", "", "N/A", "2026-06-31T25:61:00Z",
             "2026-02-29T00:00:00Z", "x", None]
    df = logs(spark, [("A", t, 1.0, 1.0, 1.0) for t in texts])
    got = [r.event_time for r in df.collect()]
    assert got[0] == datetime(2026, 6, 1, 18, 17)
    assert got[1] == datetime(2026, 6, 2, 21, 1)
    assert got[2] == datetime(2026, 6, 4, 12, 3)
    assert all(t is None for t in got[3:])


def test_strict_time_parsing_raises(spark):
    from rigsense.functions import parse_event_time
    df = spark.createDataFrame([("x",)], "t string")
    with pytest.raises(Exception):
        df.select(parse_event_time("t", strict=True)).collect()


def test_exact_mean_of_equal_values(spark):
    from rigsense.functions import exact_mean
    rows = [(g, 85.3) for g in range(1, 40) for _ in range(g)]
    df = spark.createDataFrame(rows, "g int, v double")
    means = df.groupBy("g").agg(exact_mean("v").alias("m"))
    assert {r.m for r in means.collect()} == {85.3}
    assert means.agg(F.stddev_samp("m")).first()[0] == 0.0


def test_one_aggregation_alignment_equals_the_full_outer_join(spark, odd_root):
    from rigsense.operators import align_feeds, aligned_hours, log_rollup, vibration_rollup
    from rigsense.sources import log_readings, vibration_readings
    logs, vibs = log_readings(spark, odd_root), vibration_readings(spark, odd_root)
    joined = align_feeds(log_rollup(logs).drop("readings", "window_end"),
                         vibration_rollup(vibs).drop("readings", "window_end"),
                         ["equipment_id", "window_start"])
    union = aligned_hours(logs, vibs).drop("window_end")
    other = (union.columns, [tuple(r) for r in union.collect()])
    assert compare(joined.select(*union.columns).collect(), union.columns, other) is None


def test_flatten_and_nest_round_trip(spark):
    from rigsense.operators import flatten_fields, nest_fields
    df = spark.createDataFrame([(("v1", "p1"), (1.0, 2.0))],
                               "metadata struct<firmware:string,protocol:string>, "
                               "metrics struct<a:double,b:double>")
    flat = flatten_fields(df, {"a": "metrics.a", "b": "metrics.b"}, drop=("metrics",))
    assert flat.columns == ["metadata", "a", "b"]
    back = nest_fields(flat, {"metrics": {"a": "a", "b": "b"}})
    assert back.first().metrics.a == 1.0 and back.columns == ["metadata", "metrics"]


def test_results_do_not_depend_on_the_session_zone(spark, odd_root):
    from rigsense.plans.catalog import JOBS

    def snapshot():
        days = JOBS["machine_daily_summary"](spark, odd_root)
        hours = JOBS["hourly_log_means"](spark, odd_root).select(
            "equipment_id", F.unix_seconds("window_start").alias("s"), "readings")
        return (sorted((r.equipment_id, str(r.day), r.hours) for r in days.collect()),
                sorted(hours.collect(), key=str))

    in_utc = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        elsewhere = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert in_utc == elsewhere


def test_correlation_needs_two_varying_sides(spark):
    hours = {"one": ([80.0], [50.0]), "flat": ([80.0, 81.0], [50.0, 50.0]), "up": ([80.0, 81.0, 82.0], [50.0, 51.0, 52.0]),
             "down": ([80.0, 81.0], [51.0, 50.0])}
    stored = spark.createDataFrame(
        [(machine, (T0 + timedelta(hours=h), T0 + timedelta(hours=h + 1)), temp, None, None, hz, None, None)
         for machine, sides in hours.items() for h, (temp, hz) in enumerate(zip(*sides, strict=True))], schemas.FEATURE_SCHEMA)
    got = {r.equipment_id: (r.pairs, r.corr) for r in temp_vibration_correlation(spark, "", stored).collect()}
    assert got == {"one": (1, None), "flat": (2, None), "up": (3, pytest.approx(1)), "down": (2, pytest.approx(-1))}
