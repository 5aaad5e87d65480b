"""Reports from the stored feature table give what they give from the raw feeds."""

from inspect import signature

import pytest

from rigsense.plans.catalog import JOBS
from rigsense.plans.features import equipment_features
from tests.compare import compare

REPORTS = sorted(name for name, job in JOBS.items() if "features" in signature(job).parameters)
# These also count raw rows.
ALSO_RAW = {"firmware_anomaly_rates", "machine_health_summary"}


@pytest.fixture(scope="module")
def stored(spark, small_root, tmp_path_factory):
    return equipment_features(spark, small_root, str(tmp_path_factory.mktemp("curated")))


@pytest.mark.parametrize("name", REPORTS)
def test_report_from_stored_features(spark, small_root, stored, name):
    built, read = JOBS[name](spark, small_root), JOBS[name](spark, small_root, features=stored)
    assert compare(read.collect(), read.columns, (built.columns, [tuple(r) for r in built.collect()])) is None
    raw = [f for f in read.inputFiles() if "sensor_logs" in f or "vibration_readings" in f]
    assert bool(raw) == (name in ALSO_RAW)
