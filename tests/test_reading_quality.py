"""Steps of the data-quality jobs, on made-up rows."""

from pyspark.sql import functions as F

from rigsense import schemas
from rigsense.operators.quality import copies_per_group, row_digest
from rigsense.plans.quality import reading_completeness
from rigsense.session import open_file_per_value


def test_split_tables_are_written_without_sorting(spark, tmp_path):
    def write(name):
        rows = spark.range(0, 1000, 1, 1).withColumn("part", F.col("id") % 2)
        rows.write.partitionBy("part").parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name)).groupBy("part").count().orderBy("part").collect()
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    with open_file_per_value(spark, 2):
        assert int(spark.conf.get(setting)) > 2
        inside = write("inside")
    assert spark.conf.get(setting) == before and inside == write("outside")


def test_only_equal_rows_are_copies(spark):
    rows = [("A", (None, "x"), (0.0, 1.0, None)), ("A", ("x", None), (0.0, 1.0, None)), ("A", None, (-0.0, 1.0, None)),
            ("A", None, (0.0, 1.0, None)), ("A", (None, None), (0.0, 1.0, None)), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "equipment_id string, metadata struct<firmware string, protocol string>, "
                               "metrics struct<a double, b double, c double>")
    assert df.select(row_digest(df, df.columns)).distinct().count() == 5
    got = {tuple(r) for r in copies_per_group(df, ["equipment_id"], df.columns).collect()}
    assert got == {("A", 1, 1), (None, 1, 1)}


def test_seconds_of_an_hour_count_once(spark, tmp_path):
    times = ["2026-06-01T10:00:00Z", "2026-06-01T10:00:00Z", "2026-06-01T10:14:59Z", "2026-06-01T10:15:00Z",
             "2026-06-01T17:59:59+07:00", "1969-12-31T23:59:59Z", "junk"]
    root = str(tmp_path)
    spark.createDataFrame([(t, "A", None, None, "2026-06-01") for t in times], schemas.SENSOR_LOGS_SCHEMA) \
        .write.parquet(f"{root}/sensor_logs.parquet")
    spark.createDataFrame([(times[0], "A", "1.0", "2026-06-01")], schemas.VIBRATION_READINGS_SCHEMA) \
        .write.parquet(f"{root}/vibration_readings.parquet")
    report = reading_completeness(spark, root)
    assert sorted((r.log_seconds, r.vib_seconds) for r in report.collect()) == [(1, 0), (4, 1)]
    # No shuffle has a row for each second.
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert not any("_sec" in line.split("[")[1] for line in plan.splitlines() if "Aggregate [" in line)
