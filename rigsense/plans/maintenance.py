"""Maintenance reports: failures and downtime next to what the sensors showed.

Workshop orders with a failure code are failures.  Machine ids match exactly as
entered.  The reports that compare failures with hourly features put both on one
timeline per machine and look back or ahead with a range of time, so a failure
meets at most the hours of its lookback and no pairs are built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigsense.functions import (DAY_SECONDS, HOUR_SECONDS, abs_zscore, epoch_seconds, flag_above, parse_event_time,
                                utc_date)
from rigsense.operators.anomaly import score_against_baseline
from rigsense.operators.quality import log_quarantine_reason, vibration_quarantine_reason
from rigsense.plans.features import report_hours
from rigsense.plans.quality import flat_sensor_hours
from rigsense.plans.warehouse import refresh_features
from rigsense.session import run_folder
from rigsense.sources import (read_equipment, read_maintenance_events, read_sensor_logs,
                              read_vibration_readings)

MICROS = 1_000_000
HOUR = HOUR_SECONDS * MICROS
WEEK = 7 * DAY_SECONDS * MICROS
FIRST_MONDAY = -3 * DAY_SECONDS * MICROS  # of the week that holds 1970-01-01
LOOKBACK_HOURS = 72
THRESHOLDS = (1.5, 2.0, 2.5, 3.0)


def scored_hours(features: DataFrame) -> DataFrame:
    """Feature hours with scores and flags for both temperature and vibration."""
    rows = features.select("equipment_id", "window_start", "avg_vib", "z_score_temp", "is_temp_anomaly")
    return score_against_baseline(rows, ["equipment_id"], "avg_vib", "z_score_vib", "is_vib_anomaly").drop("avg_vib")


def _timeline(events: DataFrame, hours: DataFrame) -> DataFrame:
    """Failures at their opening and feature hours at their end, on one time axis."""
    failures = events.where(F.col("failure_code").isNotNull()).select(
        "event_no", "equipment_id", "opened_at", "failure_code", F.unix_micros("opened_at").alias("_at"),
        # Failures without an id have no telemetry; each is a partition of its own.
        F.when(F.col("equipment_id").isNull(), F.col("event_no")).alias("_alone"))
    ends = hours.withColumn("_at", (epoch_seconds("window_start") + HOUR_SECONDS) * MICROS)
    return failures.unionByName(ends, allowMissingColumns=True)


def _within(first: int, last: int):
    return Window.partitionBy("equipment_id", "_alone").orderBy("_at").rangeBetween(first, last)


def warning_lead_times(events: DataFrame, hours: DataFrame, lookback_hours: int = LOOKBACK_HOURS) -> DataFrame:
    """One row per failure: hours with telemetry in its lookback, the first flagged
    hour of each sensor there, and the time from the earlier one's end to the failure.

    The lookback holds hours that start at most ``lookback_hours`` before the
    failure and end by then.  ``hours`` comes from :func:`scored_hours`."""
    before = _within(-(lookback_hours - 1) * HOUR, 0)
    line = _timeline(events, hours).withColumns({
        "hours_seen": F.count("window_start").over(before),
        "first_temp_flag": F.min(F.when(F.col("is_temp_anomaly"), F.col("window_start"))).over(before),
        "first_vib_flag": F.min(F.when(F.col("is_vib_anomaly"), F.col("window_start"))).over(before)})
    first = F.unix_micros(F.least("first_temp_flag", "first_vib_flag")) + HOUR
    return line.where(F.col("event_no").isNotNull()).select(
        "event_no", "equipment_id", "opened_at", "failure_code", "hours_seen", "first_temp_flag",
        "first_vib_flag", ((F.col("_at") - first) / HOUR).alias("lead_hours"))


def threshold_backtest(events: DataFrame, hours: DataFrame, thresholds: Sequence[float] = THRESHOLDS,
                       lookback_hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Per sensor and score threshold: how many flagged hours a failure followed
    (precision) and how many failures a flagged hour preceded (recall).  Failures
    without a scored hour in their lookback do not count; a ratio over nothing is null."""
    span = (lookback_hours - 1) * HOUR
    scores = {"temp": "z_score_temp", "vib": "z_score_vib"}
    line = _timeline(events, hours).withColumns({
        "_followed": F.count("event_no").over(_within(0, span)) > 0,
        **{f"_best_{m}": F.max(z).over(_within(-span, 0)) for m, z in scores.items()}})

    def counts(metric: str, threshold: float) -> Column:
        failure, best = F.col("event_no").isNotNull(), F.col(f"_best_{metric}")
        flagged = F.col(scores[metric]) > threshold
        return F.struct(
            F.lit(metric).alias("metric"), F.lit(float(threshold)).alias("threshold"),
            F.count_if(flagged).alias("flagged_hours"), F.count_if(flagged & F.col("_followed")).alias("followed"),
            F.count_if(failure & best.isNotNull()).alias("failures"),
            F.count_if(failure & (best > threshold)).alias("warned"))
    table = line.agg(F.array(*[counts(m, t) for m in scores for t in thresholds]).alias("rows")).select(F.inline("rows"))
    return table.withColumns({
        "precision": F.try_divide("followed", "flagged_hours"), "recall": F.try_divide("warned", "failures")})


def _week(micros: Column) -> Column:
    """Start of the UTC week (Monday) that holds a time."""
    return micros - F.pmod(micros - F.lit(FIRST_MONDAY), F.lit(WEEK))


def downtime(failures: DataFrame, still_open_until: int | None) -> DataFrame:
    """Stretches (``_from``, ``_to``) in which a machine was down, without overlaps."""
    ends = F.coalesce(F.unix_micros("closed_at"), F.lit(still_open_until).cast("long"))
    rows = failures.select("equipment_id", "site_id", F.unix_micros("opened_at").alias("_from"), ends.alias("_to"))
    # What earlier orders of the machine already cover is cut off the start.
    earlier = (Window.partitionBy("equipment_id").orderBy("_from", "_to")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_covered", F.max("_to").over(earlier))
            .withColumn("_from", F.greatest("_from", "_covered")).where(F.col("_from") < F.col("_to")))


def reliability_by_week(events: DataFrame, features: DataFrame, registry: DataFrame) -> DataFrame:
    """Per site and UTC week: failures opened, machines down, hours down and running hours.

    ``features`` is the stored hourly feature table.  An order still open counts
    until the latest time in ``events``; one closed before it opened is no downtime."""
    latest = events.agg(F.unix_micros(F.max(F.greatest("opened_at", "closed_at")))).first()[0]
    sites = registry.select("equipment_id", "site_id")
    failures = events.where(F.col("failure_code").isNotNull()).join(sites, "equipment_id")
    none = F.lit(0).cast("long")
    opened = failures.select("site_id", "equipment_id", _week(F.unix_micros("opened_at")).alias("_week"),
                             F.lit(1).cast("long").alias("failures"), none.alias("_down"), none.alias("running_hours"))
    down = downtime(failures, latest).withColumn(
        "_week", F.explode(F.sequence(_week(F.col("_from")), _week(F.col("_to") - 1), F.lit(WEEK))))
    inside = F.least(F.col("_to"), F.col("_week") + WEEK) - F.greatest("_from", "_week")
    down = down.select("site_id", "equipment_id", "_week", none.alias("failures"), inside.alias("_down"),
                       none.alias("running_hours"))
    running = (features.select("equipment_id", F.unix_micros("time_window.start").alias("_start")).distinct()
               .where(F.col("_start").isNotNull()).join(sites, "equipment_id")
               .select("site_id", "equipment_id", _week(F.col("_start")).alias("_week"), none.alias("failures"),
                       none.alias("_down"), F.lit(1).cast("long").alias("running_hours")))
    machines = opened.unionByName(down).unionByName(running).groupBy("site_id", "_week", "equipment_id").agg(
        *[F.sum(c).alias(c) for c in ("failures", "_down", "running_hours")])
    return machines.groupBy("site_id", "_week").agg(
        F.sum("failures").alias("failures"), F.count_if(F.col("_down") > 0).alias("machines_down"),
        (F.sum("_down") / HOUR).alias("down_hours"), F.sum("running_hours").alias("running_hours"),
    ).select("site_id", utc_date(F.timestamp_micros("_week")).alias("week_start"), "failures", "machines_down",
             "down_hours", "running_hours")


def failure_warning_lead_times(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """For each failure, whether a sensor flag came before it and how many hours ahead."""
    return warning_lead_times(read_maintenance_events(spark, root), scored_hours(report_hours(spark, root, features)))


def anomaly_threshold_backtest(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """How well sensor flags foretell failures at several thresholds, to choose one for alerts."""
    return threshold_backtest(read_maintenance_events(spark, root), scored_hours(report_hours(spark, root, features)))


def weekly_reliability_report(spark: SparkSession, root: str) -> DataFrame:
    """Unplanned downtime and running hours per site and week, after a refresh of the feature table."""
    return reliability_by_week(read_maintenance_events(spark, root), refresh_features(spark, root),
                               read_equipment(spark, root))


def _landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of both feeds by machine, event date, landing date and whether a
    quarantine rule sets them aside.  Written once, since the report's period comes from it."""
    def per_feed(raw: DataFrame, rule) -> DataFrame:
        timed = raw.withColumn("_time", parse_event_time("timestamp"))
        return timed.select("equipment_id", utc_date("_time").alias("event_day"),
                            F.col("file_date").try_cast("date").alias("landed"),
                            rule(event_time=F.col("_time")).isNotNull().alias("set_aside"))
    rows = per_feed(read_sensor_logs(spark, root), log_quarantine_reason).unionByName(
        per_feed(read_vibration_readings(spark, root), vibration_quarantine_reason))
    daily = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("rows"))
    folder = run_folder(spark, "landed-rows")
    daily.write.parquet(folder)
    return spark.read.schema(daily.schema).parquet(folder)


def machine_health_summary(spark: SparkSession, root: str, days: int = 7,
                           features: DataFrame | None = None) -> DataFrame:
    """Maintenance triage over the last ``days`` dates of data: per machine its hours,
    flagged hours, share of hours with a stuck sensor, late rows and quarantined rows.

    The last date is the latest event date that is not after its row's landing date,
    so a clock running ahead does not move the period."""
    landed = _landed_rows(spark, root)
    last = F.lit(landed.where(F.col("event_day") <= F.col("landed")).agg(F.max("event_day")).first()[0]).cast("date")

    def recent(day: Column) -> Column:
        return day.between(F.date_sub(last, days - 1), last)
    hours = scored_hours(report_hours(spark, root, features)).where(recent(utc_date("window_start"))).groupBy("equipment_id").agg(
        F.count(F.lit(1)).alias("hours"), F.count_if("is_temp_anomaly").alias("temp_flags"),
        F.count_if("is_vib_anomaly").alias("vib_flags"))
    stuck = (flat_sensor_hours(spark, root).select("equipment_id", "window_start").distinct()
             .where(recent(utc_date("window_start"))).groupBy("equipment_id").agg(F.count(F.lit(1)).alias("_stuck")))
    late = recent(F.col("event_day")) & (F.col("landed") > F.col("event_day"))
    rows = landed.groupBy("equipment_id").agg(
        F.sum(F.when(late, F.col("rows"))).alias("late_rows"),
        F.sum(F.when(recent(F.col("landed")) & F.col("set_aside"), F.col("rows"))).alias("quarantined_rows"))
    parts = hours.unionByName(stuck, allowMissingColumns=True).unionByName(rows, allowMissingColumns=True)
    counts = [c for c in parts.columns if c != "equipment_id"]
    return (parts.where(F.trim("equipment_id") != "").groupBy("equipment_id")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
            .where(F.col("hours") + F.col("late_rows") + F.col("quarantined_rows") > 0)
            .select("equipment_id", "hours", "temp_flags", "vib_flags",
                    F.try_divide("_stuck", "hours").alias("stuck_share"), "late_rows", "quarantined_rows"))


def under_repair(hours: DataFrame, events: DataFrame) -> DataFrame:
    """``hours`` with ``under_repair``: whether part of the hour lies between opening
    and closing of an order of exactly that machine.

    Of the orders opened before the hour's end, the one that closes last decides.
    Open orders have no end; orders that close when they open, or before, do not count."""
    closed = F.coalesce("closed_at", F.lit("9999-12-31").cast("timestamp"))
    orders = events.where(F.col("equipment_id").isNotNull() & (closed > F.col("opened_at"))).select(
        "equipment_id", F.col("opened_at").alias("_at"), closed.alias("_closed"))
    line = hours.withColumn("_at", F.timestamp_seconds(epoch_seconds("window_start") + HOUR_SECONDS)) \
        .unionByName(orders, allowMissingColumns=True)
    # An order opened at the very end of an hour comes after it.
    before = Window.partitionBy("equipment_id").orderBy("_at", F.col("_closed").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.max("_closed").over(before)
    return (line.withColumn("under_repair", F.coalesce(last > F.col("window_start"), F.lit(False)))
            .where(F.col("window_start").isNotNull()).select(*hours.columns, "under_repair"))


def repair_aware_anomalies(spark: SparkSession, root: str, threshold: float = 2.0,
                           features: DataFrame | None = None) -> DataFrame:
    """Temperature and vibration scores against each machine's normal operation: hours
    under repair do not count in its mean and deviation and get no score."""
    hours = report_hours(spark, root, features).select("equipment_id", "window_start", "avg_temp", "avg_vib")
    marked = under_repair(hours, read_maintenance_events(spark, root))
    machine = Window.partitionBy("equipment_id")
    names = {"temp": "avg_temp", "vib": "avg_vib"}
    marked = marked.withColumns({name: F.when(~F.col("under_repair"), F.col(c)) for name, c in names.items()})
    marked = marked.withColumns({f"z_score_{name}": F.when(
        F.min(name).over(machine) < F.max(name).over(machine),
        abs_zscore(name, F.avg(name).over(machine), F.stddev_samp(name).over(machine))) for name in names})
    return marked.select("equipment_id", "window_start", "under_repair", *[c for name in names for c in (
        f"z_score_{name}", flag_above(f"z_score_{name}", threshold).alias(f"is_{name}_anomaly"))])
