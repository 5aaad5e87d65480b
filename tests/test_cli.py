"""The command line runs jobs and the daily refresh."""

from rigsense.__main__ import main
from rigsense.plans import landing
from rigsense.sources import read_sensor_logs, read_vibration_readings


def test_list_and_run(spark, small_root, capsys, tmp_path):
    assert main(["list"]) == 0
    assert "equipment_features" in capsys.readouterr().out
    out = str(tmp_path / "hourly")
    assert main(["run", "hourly_log_means", small_root, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_refresh_command(spark, small_root, capsys, tmp_path):
    logs_root, vib_root = str(tmp_path / "logs"), str(tmp_path / "vib")
    landing.land_log_records(read_sensor_logs(spark, small_root), logs_root)
    landing.land_vibration_rows(read_vibration_readings(spark, small_root), vib_root)
    args = ["refresh", "--logs", logs_root, "--vibration", vib_root,
            "--warehouse", str(tmp_path / "wh"),
            "--seed-target", f"{small_root}/feature_target.parquet"]
    assert main(args) == 0
    assert "target_version=2" in capsys.readouterr().out
