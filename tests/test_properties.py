"""Properties of fill, features and upsert on generated series.  All series
are made up by the tests."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rigsense import schemas
from rigsense.operators import build_features, forward_fill
from rigsense.sources import scan_sensor_logs, scan_vibration_readings

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.one_of(st.none(), st.floats(min_value=-50, max_value=200, allow_nan=False).map(
    lambda v: round(v, 2)))
series = st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 40), values),
                  min_size=1, max_size=40)


@SETTINGS
@given(rows=series)
def test_fill_keeps_known_values_and_is_idempotent(spark, rows):
    dedup = {(i, t): v for i, t, v in rows}
    df = spark.createDataFrame([(i, t, v) for (i, t), v in dedup.items()],
                               "id string, t int, v double")
    once = {(r.id, r.t): r.v for r in forward_fill(df, ["id"], "t", ["v"]).collect()}
    for key, v in dedup.items():
        if v is not None:
            assert once[key] == v
    for (i, t), v in once.items():
        earlier = [dedup[(i, u)] for u in range(t + 1) if dedup.get((i, u)) is not None]
        assert v == (earlier[-1] if earlier else None)
    twice = forward_fill(spark.createDataFrame([(i, t, v) for (i, t), v in once.items()],
                                               "id string, t int, v double"), ["id"], "t", ["v"])
    assert {(r.id, r.t): r.v for r in twice.collect()} == once


def _logs(spark, rows, partitions):
    t0 = datetime(2026, 6, 1)
    data = [((t0 + timedelta(minutes=17 * t)).strftime("%Y-%m-%dT%H:%M:%SZ"), i, None,
             (v, 3000.0, 1800.0), "2026-06-01") for i, t, v in rows]
    raw = spark.createDataFrame(data, schemas.SENSOR_LOGS_SCHEMA).repartition(partitions)
    return scan_sensor_logs(raw)


@SETTINGS
@given(rows=series, partitions=st.integers(1, 5))
def test_features_ignore_input_order_and_partitioning(spark, rows, partitions):
    no_vib = scan_vibration_readings(spark.createDataFrame([], schemas.VIBRATION_READINGS_SCHEMA))

    def run(data, parts):
        out = build_features(_logs(spark, data, parts), no_vib).collect()
        return sorted((r.equipment_id, r.window_start, None if r.avg_temp is None
                       else round(r.avg_temp, 9), r.is_temp_anomaly) for r in out)
    first = run(rows, partitions)
    assert first == run(list(reversed(rows)), 1)
    keys = [(i, w) for i, w, _, _ in first]
    assert len(keys) == len(set(keys))
