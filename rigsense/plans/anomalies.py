"""Anomaly reports over the hourly feature table.

All reports start from the feature rows of machines with a known (non-null)
id: hourly means, carried forward, scored against the machine's whole filled
history.  Given the stored feature table as ``features``, a report reads that
instead of the raw feeds.  Per-machine windows here run over hourly rows, so
their partitions stay small however many raw readings a machine sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigsense.functions import HOUR_SECONDS, abs_zscore, epoch_seconds, flag_above, utc_date
from rigsense.operators import score_against_baseline
from rigsense.operators.drift import slow_drifts
from rigsense.operators.features import FEATURE_MEANS
from rigsense.operators.sessions import consecutive_runs
from rigsense.plans.features import report_hours

ANOMALY_THRESHOLD = 2.0


def temperature_anomaly_hours(spark: SparkSession, root: str, threshold: float = ANOMALY_THRESHOLD,
                              features: DataFrame | None = None) -> DataFrame:
    """Machine-hours whose filled temperature lies more than ``threshold``
    sample deviations from the machine's mean, hot or cold."""
    rows = report_hours(spark, root, features).drop("z_score_temp", "is_temp_anomaly")
    scored = score_against_baseline(rows, ["equipment_id"], "avg_temp", "z_score_temp", None,
                                    keep_baseline=True, mean_col="mean_temp", sd_col="_sd")
    return (scored.where(F.col("z_score_temp") > F.lit(threshold))
            .select("equipment_id", "window_start", "avg_temp", "mean_temp", "z_score_temp"))


def vibration_anomalies(spark: SparkSession, root: str, threshold: float = ANOMALY_THRESHOLD,
                        features: DataFrame | None = None) -> DataFrame:
    """Each machine-hour's filled vibration scored against the machine's own
    history, with a flag above ``threshold``."""
    rows = report_hours(spark, root, features).select("equipment_id", "window_start", "avg_vib")
    return score_against_baseline(rows, ["equipment_id"], "avg_vib", "z_score_vib",
                                  "is_vib_anomaly", threshold)


def metric_anomalies(spark: SparkSession, root: str, threshold: float = ANOMALY_THRESHOLD,
                     features: DataFrame | None = None) -> DataFrame:
    """Z-scores and flags for all four hourly metrics in one long table.

    The eight baseline aggregates share one per-machine window (one shuffle,
    one pass), then the rows are unpivoted."""
    rows = report_hours(spark, root, features).select("equipment_id", "window_start", *FEATURE_MEANS)
    names = {"avg_temp": "temp", "avg_psi": "psi", "avg_rpm": "rpm", "avg_vib": "vib"}
    w = Window.partitionBy("equipment_id")
    rows = rows.withColumns({
        **{f"_m_{c}": F.avg(c).over(w) for c in FEATURE_MEANS},
        **{f"_s_{c}": F.stddev_samp(c).over(w) for c in FEATURE_MEANS}})
    rows = rows.withColumns({f"_z_{c}": abs_zscore(c, f"_m_{c}", f"_s_{c}") for c in FEATURE_MEANS})
    stacked = F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(col).alias("value"),
                 F.col(f"_z_{col}").alias("z_score"),
                 flag_above(f"_z_{col}", threshold).alias("is_anomaly"))
        for col, name in names.items()]))
    return rows.select("equipment_id", "window_start", stacked)


def guarded_temperature_scores(spark: SparkSession, root: str, min_stddev: float = 1e-9,
                               threshold: float = ANOMALY_THRESHOLD, features: DataFrame | None = None) -> DataFrame:
    """Temperature scores that stay empty for near-constant sensors: no score
    when the machine's deviation is at or below ``min_stddev``."""
    rows = report_hours(spark, root, features).select("equipment_id", "window_start", "avg_temp")
    return score_against_baseline(rows, ["equipment_id"], "avg_temp", "z_score_temp", "is_temp_anomaly",
                                  threshold, min_stddev)


def anomaly_counts_per_machine(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """Per machine: feature hours, scored hours, flagged hours and flag rate."""
    return (report_hours(spark, root, features).groupBy("equipment_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count("z_score_temp").alias("scored_hours"),
        F.count(F.when(F.col("is_temp_anomaly"), 1)).alias("anomaly_hours"))
        .withColumn("anomaly_rate", F.when(F.col("scored_hours") > 0,
                                           F.col("anomaly_hours") / F.col("scored_hours"))))


def anomaly_episodes(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """Consecutive flagged hours of a machine grouped into alert episodes.

    Gaps and islands: within a machine, flagged hours whose hour number minus
    their rank is equal are consecutive."""
    flagged = report_hours(spark, root, features).where(F.col("is_temp_anomaly"))
    hour_no = (epoch_seconds("window_start") / F.lit(HOUR_SECONDS)).cast("long")
    w = Window.partitionBy("equipment_id").orderBy("window_start")
    islands = flagged.withColumn("_island", hour_no - F.row_number().over(w))
    return (islands.groupBy("equipment_id", "_island").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("hours"),
        F.max("z_score_temp").alias("max_z"))
        .drop("_island"))


def top_temperature_deviations(spark: SparkSession, root: str, k: int = 10,
                               features: DataFrame | None = None) -> DataFrame:
    """The ``k`` most deviant temperature hours of each machine (ties: earlier
    hour first).  The limit is the report itself."""
    rows = report_hours(spark, root, features).where(F.col("z_score_temp").isNotNull())
    w = Window.partitionBy("equipment_id").orderBy(F.col("z_score_temp").desc(),
                                                   F.col("window_start").asc())
    return (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("equipment_id", "rank", "window_start", "avg_temp", "z_score_temp"))


def rolling_daily_temperature(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """Trailing 24-hour mean of filled hourly temperature per machine: rows
    whose hour start lies in ``(start - 24 h, start]``; missing hours simply do
    not count."""
    rows = report_hours(spark, root, features).withColumn("_t", epoch_seconds("window_start"))
    w = Window.partitionBy("equipment_id").orderBy("_t").rangeBetween(-(86400 - 1), 0)
    return rows.select("equipment_id", "window_start", "avg_temp",
                       F.avg("avg_temp").over(w).alias("rolling_temp"),
                       F.count("avg_temp").over(w).alias("hours_in_window"))


def temp_vibration_correlation(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """Per machine, the Pearson correlation of filled hourly temperature and
    vibration over hours where both are known."""
    pairs = report_hours(spark, root, features).where(
        F.col("avg_temp").isNotNull() & F.col("avg_vib").isNotNull())
    # Pearson's r is undefined for one pair or a constant side; it is null there.
    # Spark's own corr() would divide by zero.
    sides = F.when((F.min("avg_temp") < F.max("avg_temp")) & (F.min("avg_vib") < F.max("avg_vib")),
                   F.stddev_pop("avg_temp") * F.stddev_pop("avg_vib"))
    return pairs.groupBy("equipment_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.try_divide(F.covar_pop("avg_temp", "avg_vib"), sides).alias("corr"))


def machine_daily_summary(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """Per machine and UTC day: hours, mean and maximum filled temperature,
    mean filled vibration and flagged hours."""
    rows = report_hours(spark, root, features)
    return rows.groupBy("equipment_id", utc_date("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("avg_temp").alias("mean_temp"),
        F.max("avg_temp").alias("max_temp"),
        F.avg("avg_vib").alias("mean_vib"),
        F.count(F.when(F.col("is_temp_anomaly"), 1)).alias("anomaly_hours"))


def fleet_hourly_overview(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """Per UTC hour across the fleet: machines reporting, their mean filled
    temperature (each machine weighs the same) and flagged machines."""
    # Feature rows are unique per machine and hour, so counting rows counts
    # distinct machines without a second aggregation.
    return report_hours(spark, root, features).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("machines"),
        F.avg("avg_temp").alias("mean_temp"),
        F.count(F.when(F.col("is_temp_anomaly"), 1)).alias("anomalies"))


def vibration_anomaly_episodes(spark: SparkSession, root: str, threshold: float = ANOMALY_THRESHOLD,
                               features: DataFrame | None = None) -> DataFrame:
    """Consecutive flagged vibration hours of a machine grouped into episodes,
    as :func:`anomaly_episodes` does for temperature."""
    flagged = vibration_anomalies(spark, root, threshold, features).where(F.col("is_vib_anomaly"))
    return consecutive_runs(flagged, "equipment_id", "window_start", HOUR_SECONDS, [
        F.min("window_start").alias("episode_start"),
        F.timestamp_seconds(epoch_seconds(F.max("window_start")) + F.lit(HOUR_SECONDS))
        .alias("episode_end"),
        F.count(F.lit(1)).alias("hours"),
        F.max("z_score_vib").alias("max_z")])


def slow_drift_alerts(spark: SparkSession, root: str, slack: float = 0.5, limit: float = 8.0,
                      features: DataFrame | None = None) -> DataFrame:
    """Stretches in which a machine's temperature, pressure, RPM or vibration creeps
    away from its mean, hour by hour too little to be flagged."""
    rows = report_hours(spark, root, features).select("equipment_id", "window_start", *FEATURE_MEANS)
    machine = Window.partitionBy("equipment_id")
    # A sensor stuck at one value has no deviation.
    scores = {c.removeprefix("avg_"): F.when(F.min(c).over(machine) < F.max(c).over(machine), (
        F.col(c) - F.avg(c).over(machine)) / F.stddev_samp(c).over(machine)) for c in FEATURE_MEANS}
    stacked = F.inline(F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).alias("score")) for name in scores]))
    long = rows.withColumns(scores).select("equipment_id", "window_start", stacked)
    return slow_drifts(long, ["equipment_id", "metric"], "window_start", "score", slack, limit).select(
        "equipment_id", "metric", "direction", "drift_start", "detected_at", "drift_end", F.col("rows").alias("hours"),
        "peak_score")
