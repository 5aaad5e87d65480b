"""Warehouse jobs: curated features, staging, upsert into the target table.

The daily refresh recomputes the feature table from all raw rows (scores and
fill depend on each machine's whole history, so they cannot be computed
incrementally), then:

1. writes the curated Parquet dataset as a new version of a versioned table;
2. checks that no non-null key repeats in it, before anything is published;
3. publishes the curated version and reloads the staging table from it;
4. merges staging into the target and publishes the merged rows as the
   target's next version;
5. reports staged and target row counts, observed while writing.

Every publish is atomic (see :class:`rigsense.sources.VersionedTable`), so a
run stopped at any point leaves the previous target readable, and a rerun
starts again from the last published target, adding unmatched rows once.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rigsense import schemas
from rigsense.functions import nan_to_null, utc_date
from rigsense.operators import (assert_unique_keys, build_features, flatten_feature_table,
                                merge_upsert, to_feature_table, upsert_change_counts)
from rigsense.operators.changes import apply_changes, assert_same_rows, row_changes
from rigsense.operators.features import FEATURE_MEANS
from rigsense.session import join_path, run_folder
from rigsense.sources import (VersionedTable, read_csv_readings, read_feature_target,
                              read_json_logs, read_sensor_logs, read_vibration_readings,
                              point_table, reload_table, scan_sensor_logs, scan_vibration_readings)

KEYS = schemas.FEATURE_KEYS
VALUES = schemas.FEATURE_VALUES


@dataclass
class FeatureWarehouse:
    """Folder layout of one feature warehouse, and the names of its tables in the
    catalog.  By default the names hold a digest of the folder, so warehouses
    that share a catalog never show each other's rows."""

    spark: SparkSession
    root: str
    staging_table: str = ""
    target_table: str = ""

    def __post_init__(self) -> None:
        own = hashlib.sha256(self.root.rstrip("/").encode()).hexdigest()[:12]
        self.staging_table = self.staging_table or f"rigsense_feature_staging_{own}"
        self.target_table = self.target_table or f"rigsense_features_{own}"

    @property
    def curated(self) -> VersionedTable:
        return VersionedTable(self.spark, join_path(self.root, "curated", "equipment_features"))

    @property
    def target(self) -> VersionedTable:
        return VersionedTable(self.spark, join_path(self.root, "target", "equipment_features"))

    @property
    def increments(self) -> VersionedTable:
        """The features of the machines that each incremental refresh recomputed."""
        return VersionedTable(self.spark, join_path(self.root, "increments", "equipment_features"))

    @property
    def alerts(self) -> VersionedTable:
        """The hours newly flagged by each monitoring run."""
        return VersionedTable(self.spark, join_path(self.root, "alerts", "temperature"))

    @property
    def changes(self) -> VersionedTable:
        """The row changes of each refresh that published them."""
        return VersionedTable(self.spark, join_path(self.root, "changes", "equipment_features"))

    @property
    def copy(self) -> VersionedTable:
        """A copy of the target's rows with an id, kept up to date by ``changes`` alone."""
        return VersionedTable(self.spark, join_path(self.root, "copy", "equipment_features"))

    @property
    def staging_path(self) -> str:
        return join_path(self.root, "staging", self.staging_table)

    def seed_target(self, rows: DataFrame) -> None:
        """Publish ``rows`` as the target's first version when it has none."""
        if not self.target.exists():
            self.target.publish(rows.select(*schemas.FEATURE_COLUMNS))

    def read_target(self) -> DataFrame:
        return self.target.read()

    def read_staging(self) -> DataFrame:
        """The rows staged last in this warehouse, from its own files."""
        return VersionedTable(self.spark, self.staging_path).read()


@dataclass
class RefreshResult:
    staged_rows: int
    target_rows: int
    target_version: int


def compute_features(logs_raw: DataFrame, vibration_raw: DataFrame,
                     machines: DataFrame | None = None) -> DataFrame:
    """The eight-column feature table from the raw feeds, null-id hours kept
    (unless ``machines`` limits it to some machines)."""
    flat = build_features(scan_sensor_logs(logs_raw), scan_vibration_readings(vibration_raw),
                          "1 hour", include_null_ids=machines is None, machines=machines)
    return to_feature_table(flat)


def stage_features(wh: FeatureWarehouse, features: DataFrame) -> int:
    """Publish curated features (after the key check) and reload staging from
    them; returns the staged row count, observed during the reload."""
    version = wh.curated.write_pending(features)
    # Check the written files (cheap: key columns only) before publishing.
    assert_unique_keys(wh.curated.read_pending(version), KEYS)
    wh.curated.commit(version)
    curated = wh.curated.read()
    obs = Observation("staged")
    reload_table(curated.observe(obs, F.count(F.lit(1)).alias("rows")), wh.staging_table,
                 wh.staging_path)
    return int(obs.get["rows"])


def merge_into_target(wh: FeatureWarehouse, source: DataFrame) -> tuple[int, int]:
    """Merge ``source`` into the target and publish the result; returns the
    new version and the target row count observed while writing."""
    merged = merge_upsert(wh.read_target(), source.select(*schemas.FEATURE_COLUMNS), KEYS, VALUES,
                          nullable_key="equipment_id")
    obs = Observation("target")
    version = wh.target.publish(merged.observe(obs, F.count(F.lit(1)).alias("rows")))
    point_table(wh.spark, wh.target_table, wh.target.version_path(version))
    return version, int(obs.get["rows"])


def run_refresh(wh: FeatureWarehouse, logs_raw: DataFrame, vibration_raw: DataFrame) -> RefreshResult:
    """One daily refresh: recompute, curate, stage, upsert, count."""
    staged = stage_features(wh, compute_features(logs_raw, vibration_raw))
    version, target_rows = merge_into_target(wh, wh.read_staging())
    return RefreshResult(staged, target_rows, version)


def landed_feeds(spark: SparkSession, log_root: str, vibration_root: str,
                 first_date: str | None = None,
                 last_date: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The two raw feeds read from their landing folders (JSON Lines logs and
    headed CSV vibration under ``date=`` folders), with declared schemas and
    the folder date as ``file_date``, in the shape of the lake tables.  The
    two roots may be the same folder: each reader picks its own files."""
    file_date = F.date_format("date", "yyyy-MM-dd").alias("file_date")
    logs = read_json_logs(spark, log_root, first_date=first_date, last_date=last_date).select(
        "timestamp", "equipment_id", "metadata", "metrics", file_date)
    vib = read_csv_readings(spark, vibration_root, first_date=first_date,
                            last_date=last_date).select(
        "timestamp", "equipment_id", "vibration_hz", file_date)
    return logs, vib


def refresh_from_lake(spark: SparkSession, log_root: str, vibration_root: str,
                      warehouse_dir: str, seed_target: DataFrame | None = None) -> RefreshResult:
    """The daily refresh reading the raw landing folders: recompute features
    from every landed file, curate, stage, upsert and count.  ``seed_target``
    becomes the target's first version when the warehouse has none."""
    wh = FeatureWarehouse(spark, warehouse_dir)
    if seed_target is not None:
        wh.seed_target(seed_target)
    logs, vib = landed_feeds(spark, log_root, vibration_root)
    return run_refresh(wh, logs, vib)


def _warehouse(spark: SparkSession, root: str, warehouse_dir: str | None) -> FeatureWarehouse:
    wh = FeatureWarehouse(spark, warehouse_dir or run_folder(spark, "warehouse"))
    wh.seed_target(read_feature_target(spark, root))
    return wh


def refresh_features(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Daily refresh from the lake at ``root``; returns the published target."""
    wh = _warehouse(spark, root, warehouse_dir)
    run_refresh(wh, read_sensor_logs(spark, root), read_vibration_readings(spark, root))
    return wh.read_target()


def load_row_counts(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rows staged by a daily refresh and rows in the target after its merge."""
    wh = _warehouse(spark, root, warehouse_dir)
    result = run_refresh(wh, read_sensor_logs(spark, root), read_vibration_readings(spark, root))
    return spark.createDataFrame([(result.staged_rows, result.target_rows)],
                                 "staged_rows bigint, target_rows bigint")


def replace_staging_features(spark: SparkSession, root: str,
                             warehouse_dir: str | None = None) -> DataFrame:
    """Reload the staging table with freshly computed features; no row staged
    by an earlier run survives.  Returns the staging table's rows."""
    wh = FeatureWarehouse(spark, warehouse_dir or run_folder(spark, "warehouse"))
    stage_features(wh, compute_features(read_sensor_logs(spark, root),
                                        read_vibration_readings(spark, root)))
    return spark.table(wh.staging_table)


def upsert_features(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Merge freshly computed features into the warehouse feature table and
    publish the result as the target's next version."""
    wh = _warehouse(spark, root, warehouse_dir)
    source = compute_features(read_sensor_logs(spark, root), read_vibration_readings(spark, root))
    stage_features(wh, source)
    merge_into_target(wh, wh.curated.read())
    return wh.read_target()


def upsert_change_counts_report(spark: SparkSession, root: str) -> DataFrame:
    """What the feature merge would do: kept, updated, inserted, result size
    and updates that null out temperature.  Nothing is written."""
    source = compute_features(read_sensor_logs(spark, root), read_vibration_readings(spark, root))
    counts = upsert_change_counts(read_feature_target(spark, root), source, KEYS,
                                  watch="avg_temp", nullable_key="equipment_id")
    return counts.withColumnRenamed("nulled", "temp_nulled")


def incremental_refresh_machines(spark: SparkSession, root: str, since: str = "2026-06-21",
                                 warehouse_dir: str | None = None) -> DataFrame:
    """Refresh the target only for machines that received files landed on or
    after ``since``, recomputing each such machine's whole history."""
    logs = read_sensor_logs(spark, root)
    vib = read_vibration_readings(spark, root)
    touched = (logs.where(F.col("file_date") >= since).select("equipment_id")
               .unionByName(vib.where(F.col("file_date") >= since).select("equipment_id"))
               .where(F.col("equipment_id").isNotNull()).distinct())
    # The touched machines limit the hourly rows, not the raw readings, so no
    # raw reading is shuffled by machine (one machine may hold a third).
    source = compute_features(logs, vib, machines=touched)
    wh = _warehouse(spark, root, warehouse_dir)
    # Written once; the key check and the merge read these hourly rows.
    version = wh.increments.write_pending(source)
    assert_unique_keys(wh.increments.read_pending(version), KEYS)
    wh.increments.commit(version)
    merge_into_target(wh, wh.increments.read())
    return wh.read_target()


def target_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the warehouse feature table held by more than one row, with the
    number of distinct value tuples; all null-id rows form one extra row."""
    t = read_feature_target(spark, root)
    keyed = t.select(
        "equipment_id",
        F.when(F.col("equipment_id").isNotNull(), F.col("time_window.start")).alias("window_start"),
        *VALUES)
    per_value = keyed.groupBy("equipment_id", "window_start", *VALUES).agg(
        F.count(F.lit(1)).alias("_n"))
    per_key = per_value.groupBy("equipment_id", "window_start").agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_values"))
    return per_key.where((F.col("rows") > 1) | F.col("equipment_id").isNull())


def target_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows next to freshly computed features for the same
    machine-hours: old and new temperature, their difference and whether the
    anomaly flag changed (null counts as a value)."""
    new = flatten_feature_table(
        compute_features(read_sensor_logs(spark, root), read_vibration_readings(spark, root))
    ).where(F.col("equipment_id").isNotNull()).select(
        "equipment_id", "window_start", F.col("avg_temp").alias("new_temp"),
        F.col("is_temp_anomaly").alias("_new_flag"))
    old = read_feature_target(spark, root).where(F.col("equipment_id").isNotNull()).select(
        "equipment_id", F.col("time_window.start").alias("window_start"),
        F.col("avg_temp").alias("old_temp"), F.col("is_temp_anomaly").alias("_old_flag"))
    joined = old.join(new, ["equipment_id", "window_start"], "inner")
    return joined.select(
        "equipment_id", "window_start", "old_temp", "new_temp",
        (F.col("new_temp") - F.col("old_temp")).alias("temp_diff"),
        (~F.col("_old_flag").eqNullSafe(F.col("_new_flag"))).alias("flag_changed"))


def newly_flagged(features: DataFrame, target: DataFrame) -> DataFrame:
    """Hours flagged in ``features`` that ``target`` did not already flag;
    ``previously`` tells whether ``target`` had the hour.  Both are feature tables."""
    new = flatten_feature_table(features).where(F.col("equipment_id").isNotNull() & F.col("is_temp_anomaly"))
    old = (target.where(F.col("equipment_id").isNotNull())
           .groupBy("equipment_id", F.col("time_window.start").alias("window_start"))
           .agg(F.max(F.coalesce(F.col("is_temp_anomaly"), F.lit(False))).alias("_was_flagged")))
    joined = new.join(old, ["equipment_id", "window_start"], "left")
    return (joined.where(~F.coalesce(F.col("_was_flagged"), F.lit(False)))
            .select("equipment_id", "window_start", "avg_temp", "z_score_temp",
                    F.when(F.col("_was_flagged").isNull(), F.lit("absent"))
                    .otherwise(F.lit("unflagged")).alias("previously")))


def new_anomaly_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Machine-hours flagged by this computation that the warehouse did not already flag."""
    features = compute_features(read_sensor_logs(spark, root), read_vibration_readings(spark, root))
    return newly_flagged(features, read_feature_target(spark, root))


def weekly_trend(features: DataFrame) -> DataFrame:
    """Per machine and UTC week (from Monday): hours, flagged hours, the mean of each
    metric and the mean temperature of the machine's previous week with rows.

    Rows that repeat an hour count once as an hour and each in the means.  An hour
    is the first grouping, so no distinct count is needed."""
    rows = features.where(F.col("equipment_id").isNotNull())
    sums = {f"{part}_{c}": agg(nan_to_null(c)) for c in FEATURE_MEANS for part, agg in (("_sum", F.sum), ("_n", F.count))}
    hours = rows.groupBy("equipment_id", F.col("time_window.start").alias("_start")).agg(
        F.max(F.coalesce("is_temp_anomaly", F.lit(False))).alias("_flagged"), *[a.alias(n) for n, a in sums.items()])
    day = utc_date("_start")
    weeks = hours.groupBy("equipment_id", F.date_sub(day, F.weekday(day)).alias("week_start")).agg(
        F.count("_start").alias("hours"), F.count_if("_flagged").alias("flagged_hours"),
        *[F.try_divide(F.sum(f"_sum_{c}"), F.sum(f"_n_{c}")).alias(c.replace("avg_", "mean_")) for c in FEATURE_MEANS])
    return weeks.withColumn("previous_temp", F.lag("mean_temp").over(
        Window.partitionBy("equipment_id").orderBy("week_start")))


def refresh_and_report(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Daily monitoring run: refresh the feature table, write the list of newly flagged
    hours and report each machine's weekly trend from the stored table, read by its name.

    The alerts compare the new features with the target as it was before this run's
    merge.  A run stopped after the merge and started again lists only what is new
    since then, so the list is published first."""
    wh = _warehouse(spark, root, warehouse_dir)
    stage_features(wh, compute_features(read_sensor_logs(spark, root), read_vibration_readings(spark, root)))
    wh.alerts.publish(newly_flagged(wh.read_staging(), wh.read_target()))
    merge_into_target(wh, wh.read_staging())
    return weekly_trend(spark.table(wh.target_table))


def feature_change_feed(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Refresh the feature table and publish which rows that changed, so that copies of
    the table can follow.  The changes are applied to such a copy, and they are only
    returned if it then equals the table.  Rows without an id are left out."""
    def known(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("equipment_id").isNotNull()).select(*schemas.FEATURE_COLUMNS)

    wh = _warehouse(spark, root, warehouse_dir)
    if not wh.copy.exists():
        wh.copy.publish(known(wh.read_target()))
    run_refresh(wh, read_sensor_logs(spark, root), read_vibration_readings(spark, root))
    version = wh.changes.write_pending(row_changes(wh.copy.read(), known(wh.read_target()), KEYS))
    changes = wh.changes.read_pending(version)
    followed = wh.copy.write_pending(apply_changes(wh.copy.read(), changes))
    assert_same_rows(wh.copy.read_pending(followed), known(wh.read_target()))
    wh.changes.commit(version)
    wh.copy.commit(followed)
    return changes
