"""Fleet reports that combine the feeds with the machine registry and sites.

Registry matching is exact: an id as sent (case and spaces included) is known
only when it equals a registry ``equipment_id``.  The registry grows with the
fleet, not with the readings; joins against it are left to the planner, which
broadcasts it only when its measured size is under the broadcast threshold
and otherwise shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsense.functions import epoch_seconds, hour_start, usable_reading, utc_date
from rigsense.plans.features import report_hours
from rigsense.session import run_folder
from rigsense.sources import (log_readings, read_equipment, read_sensor_logs, read_sites,
                              read_vibration_readings, scan_sensor_logs, vibration_readings)

# Times at or after this instant are clock faults, not the latest data.
FAR_FUTURE = "2030-01-01 00:00:00"


def features_with_equipment(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """Feature rows of known ids enriched with type, model, site and region;
    rows whose id is not in the registry keep null registry fields."""
    feats = report_hours(spark, root, features)
    eq = read_equipment(spark, root).select("equipment_id", "equipment_type", "model", "site_id")
    sites = read_sites(spark, root).select("site_id", "region_code")
    return (feats.join(eq, "equipment_id", "left").join(sites, "site_id", "left")
            .select("equipment_id", "window_start", "equipment_type", "model", "site_id",
                    "region_code", "avg_temp", "avg_vib", "z_score_temp", "is_temp_anomaly"))


def site_daily_anomalies(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """Flagged temperature hours per site, equipment type and UTC day for
    registered machines."""
    feats = report_hours(spark, root, features)
    eq = read_equipment(spark, root).select("equipment_id", "equipment_type", "site_id")
    per_machine_day = (feats.join(eq, "equipment_id", "inner")
                       .groupBy("site_id", "equipment_type", utc_date("window_start").alias("day"))
                       .agg(F.count_distinct("equipment_id").alias("machines"),
                            F.count(F.lit(1)).alias("hours"),
                            F.count(F.when(F.col("is_temp_anomaly"), 1)).alias("anomaly_hours")))
    sites = read_sites(spark, root).select("site_id", "site_name")
    return (per_machine_day.join(sites, "site_id", "left")
            .select("site_id", "site_name", "equipment_type", "day", "machines", "hours",
                    "anomaly_hours"))


def equipment_type_baselines(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """Typical filled hourly temperature, pressure, RPM and vibration per
    equipment type: machines, hours, and mean and sample deviation of each."""
    feats = report_hours(spark, root, features)
    eq = read_equipment(spark, root).select("equipment_id", "equipment_type")
    metrics = {"temp": "avg_temp", "psi": "avg_psi", "rpm": "avg_rpm", "vib": "avg_vib"}
    aggs = [F.count_distinct("equipment_id").alias("machines"), F.count(F.lit(1)).alias("hours")]
    for name, col in metrics.items():
        aggs += [F.avg(col).alias(f"mean_{name}"), F.stddev_samp(col).alias(f"sd_{name}")]
    return feats.join(eq, "equipment_id", "inner").groupBy("equipment_type").agg(*aggs)


def _both_feed_times(spark: SparkSession, root: str) -> DataFrame:
    logs = log_readings(spark, root).select("equipment_id", "event_time")
    vib = vibration_readings(spark, root).select("equipment_id", "event_time")
    # Rows without a parsed time stay; every aggregate over these rows
    # ignores null times, so each time is parsed once.
    return logs.unionByName(vib).where(F.col("equipment_id").isNotNull())


def silent_machines(spark: SparkSession, root: str, days: int = 3) -> DataFrame:
    """Registered, in-service machines with no reading in the last ``days``
    days of the data, with their latest reading time (null if never).

    The as-of time is the latest event time before a far-future cut-off.
    Every time before the cut-off is at or before the as-of time, so a
    machine had a recent reading exactly when its latest time before the
    cut-off is within ``days`` of the as-of time.  One aggregation per machine
    gives both; its result, one row per id, is written once, and the as-of
    time is its maximum, so the raw feeds are read once.
    """
    times = _both_feed_times(spark, root)
    cutoff = F.lit(FAR_FUTURE).cast("timestamp")
    last = times.groupBy("equipment_id").agg(
        F.max("event_time").alias("last_seen"),
        F.max(F.when(F.col("event_time") < cutoff, F.col("event_time"))).alias("_sane"))
    folder = run_folder(spark, "last-seen")
    last.write.parquet(folder)
    last = spark.read.schema(last.schema).parquet(folder)
    as_of = last.agg(F.unix_seconds(F.max("_sane"))).first()[0]
    since = F.timestamp_seconds(F.lit(as_of) - F.lit(days * 86400))
    last = last.withColumn("_recent", F.col("_sane") >= since)
    in_service = (read_equipment(spark, root).where(F.col("decommissioned_on").isNull())
                  .select("equipment_id", "equipment_type", "site_id"))
    return (in_service.join(last, "equipment_id", "left")
            .where(~F.coalesce(F.col("_recent"), F.lit(False)))
            .select("equipment_id", "equipment_type", "site_id", "last_seen"))


def site_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per site and UTC day: registered machines that logged and their
    operating minutes (distinct machine and event minute pairs).

    Readings collapse to distinct (machine, minute) pairs before the registry
    join, so the join sees at most 1,440 rows per machine-day, however many
    readings a machine sends."""
    logs = log_readings(spark, root).where(F.col("equipment_id").isNotNull())
    minutes = (logs.select("equipment_id",
                           F.floor(epoch_seconds("event_time") / 60).alias("_minute"))
               .distinct())
    per_day = (minutes.groupBy("equipment_id",
                               F.date_from_unix_date(F.floor(F.col("_minute") / 1440).cast("int"))
                               .alias("day"))
               .agg(F.count("_minute").alias("_minutes"))
               .where(F.col("_minutes") > 0))
    eq = read_equipment(spark, root).select("equipment_id", "site_id")
    return (per_day.join(eq, "equipment_id", "inner")
            .groupBy("site_id", "day").agg(
                F.count(F.lit(1)).alias("machines"),
                F.sum("_minutes").cast("long").alias("active_minutes")))


def unknown_equipment_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids in either feed that the registry does not know, with their rows in
    each feed and the registry id they match after trimming and upper-casing."""
    logs = read_sensor_logs(spark, root).select("equipment_id", F.lit(1).alias("_log"))
    vib = read_vibration_readings(spark, root).select("equipment_id", F.lit(0).alias("_log"))
    counts = (logs.unionByName(vib).where(F.col("equipment_id").isNotNull())
              .groupBy("equipment_id")
              .agg(F.sum("_log").cast("long").alias("log_rows"),
                   F.sum(1 - F.col("_log")).cast("long").alias("vibration_rows")))
    eq = read_equipment(spark, root).select("equipment_id")
    unknown = counts.join(eq, "equipment_id", "left_anti")
    canon = eq.select(F.col("equipment_id").alias("canonical"),
                      F.col("equipment_id").alias("_canon_key"))
    return (unknown.join(canon, F.upper(F.trim(F.col("equipment_id"))) == F.col("_canon_key"), "left")
            .select("equipment_id", "log_rows", "vibration_rows", "canonical"))


def latest_machine_status(spark: SparkSession, root: str) -> DataFrame:
    """Status board: each id's latest event time in either feed and the value
    of each metric at its latest reading where that metric was present.

    ``max_by`` keeps the latest value in one partial-then-final hash aggregation,
    so a machine with many rows spreads its work over all tasks before the
    shuffle and no row is sorted.  Of several readings at a machine's latest
    second, any may be shown."""
    logs = log_readings(spark, root).select(
        "equipment_id", "event_time", F.col("engine_temp").alias("engine_temp_c"),
        "hydraulic_psi", "rpm", F.lit(None).cast("double").alias("vibration_hz"))
    vib = vibration_readings(spark, root).select(
        "equipment_id", "event_time", *[F.lit(None).cast("double").alias(c)
                                         for c in ("engine_temp_c", "hydraulic_psi", "rpm")],
        "vibration_hz")
    rows = logs.unionByName(vib).where(F.col("equipment_id").isNotNull())
    metrics = ["engine_temp_c", "hydraulic_psi", "rpm", "vibration_hz"]
    timed = F.col("event_time").isNotNull()
    aggs = [F.max("event_time").alias("last_seen")]
    aggs += [F.max_by(m, F.when(timed & usable_reading(m), F.col("event_time"))).alias(m) for m in metrics]
    return rows.groupBy("equipment_id").agg(*aggs).where(F.col("last_seen").isNotNull()).select(
        "equipment_id", "last_seen", *metrics)


def firmware_versions(spark: SparkSession, root: str) -> DataFrame:
    """Firmware and protocol each id reported, with rows and the first and
    last parsed event times (null when none parses)."""
    logs = scan_sensor_logs(read_sensor_logs(spark, root), keep=["metadata"])
    return (logs.where(F.col("equipment_id").isNotNull())
            .groupBy("equipment_id", F.col("metadata.firmware").alias("firmware"),
                     F.col("metadata.protocol").alias("protocol"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("event_time").alias("first_seen"),
                 F.max("event_time").alias("last_seen")))


def site_local_daily_summary(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """Per site and local calendar day: machines with feature hours, feature
    hours and flagged temperature hours.

    Shift reports follow the site's clock, so each hour is assigned to the
    date of its start in the site's local time (UTC plus the site's fixed
    offset).  Machines without a site are left out.
    """
    feats = report_hours(spark, root, features).select("equipment_id", "window_start", "is_temp_anomaly")
    eq = read_equipment(spark, root).select("equipment_id", "site_id")
    sites = read_sites(spark, root).select("site_id", "site_name", "utc_offset_minutes")
    local_start = F.timestamp_seconds(epoch_seconds("window_start")
                                      + F.col("utc_offset_minutes").cast("long") * 60)
    rows = (feats.join(eq, "equipment_id", "inner").join(sites, "site_id", "inner")
            .withColumn("local_day", utc_date(local_start)))
    return rows.groupBy("site_id", "site_name", "local_day").agg(
        F.count_distinct("equipment_id").alias("machines"),
        F.count(F.lit(1)).alias("hours"),
        F.count(F.when(F.col("is_temp_anomaly"), 1)).alias("anomaly_hours"))


def firmware_anomaly_rates(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """Per firmware version and protocol: machines and machine-hours that ran
    it, flagged temperature hours among those hours, and the flag rate, to see
    whether a firmware release changes sensor behaviour.

    A machine-hour counts for every firmware its log rows reported in that
    hour (rows with a parsed time and a known id; null metadata is its own
    group).  Log rows collapse to distinct (machine, hour, firmware) before
    the join with the hourly features."""
    logs = scan_sensor_logs(read_sensor_logs(spark, root), keep=["metadata"])
    versions = (logs.where(F.col("equipment_id").isNotNull())
                .select("equipment_id", hour_start("event_time").alias("window_start"),
                        F.col("metadata.firmware").alias("firmware"),
                        F.col("metadata.protocol").alias("protocol"))
                .distinct().where(F.col("window_start").isNotNull()))
    feats = report_hours(spark, root, features).select("equipment_id", "window_start", "z_score_temp",
                                             "is_temp_anomaly")
    joined = versions.join(feats, ["equipment_id", "window_start"], "inner")
    return (joined.groupBy("firmware", "protocol").agg(
        F.count_distinct("equipment_id").alias("machines"),
        F.count(F.lit(1)).alias("hours"),
        F.count("z_score_temp").alias("scored_hours"),
        F.count(F.when(F.col("is_temp_anomaly"), 1)).alias("anomaly_hours"))
        .withColumn("anomaly_rate", F.when(F.col("scored_hours") > 0,
                                           F.col("anomaly_hours") / F.col("scored_hours"))))


def fleet_report_by_level(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """Weekly and overall totals of registered machines for the fleet, regions, sites,
    equipment types and single machines.

    Hours are first added up per machine and week, the finest level; all others add up
    these few rows.  Machines without a site or region share a group without a name."""
    hours = report_hours(spark, root, features)
    day = utc_date("window_start")
    week = F.date_sub(day, F.weekday(day))
    parts = {"hours": F.count("*"), "flagged_hours": F.count_if("is_temp_anomaly"),
             **{f"{how}_{c}": getattr(F, how)(f"avg_{c}") for c in ("temp", "vib") for how in ("sum", "count")}}
    weekly = hours.groupBy("equipment_id", week.alias("week_start")).agg(*[a.alias(n) for n, a in parts.items()])
    # The whole history has no week.  Each row is then one machine, so rows can be counted.
    total = weekly.groupBy("equipment_id").agg(*[F.sum(n).alias(n) for n in parts])
    rows = weekly.unionByName(total, allowMissingColumns=True)
    machines = read_equipment(spark, root).join(read_sites(spark, root), "site_id", "left")
    levels = {"fleet": F.lit(None).cast("string"), "region": F.col("region_code"), "site": F.col("site_id"),
              "type": F.col("equipment_type"), "machine": F.col("equipment_id")}
    named = rows.join(machines, "equipment_id").select("week_start", *parts, F.inline(F.array(*[
        F.struct(F.lit(level).alias("level"), name.alias("name")) for level, name in levels.items()])))
    return named.groupBy("level", "name", "week_start").agg(
        F.count("*").alias("machines"), F.sum("hours").alias("hours"), F.sum("flagged_hours").alias("flagged_hours"),
        *[F.try_divide(F.sum(f"sum_{c}"), F.sum(f"count_{c}")).alias(f"mean_{c}") for c in ("temp", "vib")])
