"""The hourly feature table: rollup, alignment, fill, score, flag.

For each machine and hour seen in either feed: null-skipping means of
temperature, pressure and RPM from the log feed and of vibration from the
vibration feed; nulls carried forward from the machine's latest earlier
value; the temperature's absolute z-score against the machine's whole filled
history (sample deviation); and a flag when the score is above a threshold.

Physical shape: both feeds are unioned and rolled up in one aggregation (one
shuffle, map-side partial aggregation), then fill and baseline share one
window partitioning by machine (one shuffle, one sort), in a single pass over
the raw data.  Window partitions hold hourly rows, at most 8,760 per
machine-year, however many raw rows a machine sends.  Rows with a null id are
never joined across feeds; each null-id hour is a window partition of its
own, so it keeps its hourly means, gets no score, and null ids never pile up
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigsense.operators.anomaly import score_against_baseline
from rigsense.operators.fill import forward_fill
from rigsense.operators.rollup import feed_rollup

FEATURE_MEANS = ["avg_temp", "avg_psi", "avg_rpm", "avg_vib"]
FLAT_FEATURE_COLUMNS = ["equipment_id", "window_start", "window_end", *FEATURE_MEANS,
                        "z_score_temp", "is_temp_anomaly"]


def aligned_hours(logs: DataFrame, vibration: DataFrame, every: str | int = "1 hour") -> DataFrame:
    """One row per machine and bucket seen in either feed, before any fill."""
    return feed_rollup(logs, vibration, every).select(
        "equipment_id", "window_start", "window_end", *FEATURE_MEANS)


def _machine_key(df: DataFrame) -> DataFrame:
    # Window partition key: a known id is one partition; every null-id hour
    # (per feed) is a partition of its own, so null ids are neither filled
    # nor scored across rows, and never pile up in one task.
    return df.withColumn("_null_hour", F.when(F.col("equipment_id").isNull(),
                                              F.col("window_start")))


MACHINE = ["equipment_id", "_null_feed", "_null_hour"]


def fill_hours(aligned: DataFrame) -> DataFrame:
    """Forward fill of the four means per machine; known ids only."""
    keyed = aligned.where(F.col("equipment_id").isNotNull())
    return forward_fill(keyed, ["equipment_id"], "window_start", FEATURE_MEANS)


def build_features(logs: DataFrame, vibration: DataFrame, every: str | int = "1 hour",
                   threshold: float = 2.0, min_stddev: float = 0.0,
                   include_null_ids: bool = True,
                   machines: DataFrame | None = None) -> DataFrame:
    """The feature table in flat form (``window_start``/``window_end``).

    ``logs`` and ``vibration`` are the typed reading layers
    (:func:`rigsense.sources.scan_sensor_logs`, ``scan_vibration_readings``).
    With ``include_null_ids``, null-id hours of each feed are separate rows
    with their own means and no score.  ``machines`` (a frame with an
    ``equipment_id`` column) limits the result to those machines, each over
    its whole history; the limit applies to the hourly rows, so raw readings
    are never shuffled by machine.
    """
    rolled = feed_rollup(logs, vibration, every)
    if machines is not None:
        rolled = rolled.join(machines.select("equipment_id"), "equipment_id", "left_semi")
    return score_hours(rolled, threshold, min_stddev, include_null_ids)


def score_hours(rolled: DataFrame, threshold: float = 2.0, min_stddev: float = 0.0,
                include_null_ids: bool = True) -> DataFrame:
    """The feature table in flat form from each machine's hourly means."""
    if include_null_ids:
        keyed, machine = _machine_key(rolled), MACHINE
    else:
        # Known ids only: partition by the id alone, so later per-machine
        # windows and aggregations reuse this partitioning without a shuffle.
        keyed, machine = rolled.where(F.col("equipment_id").isNotNull()), ["equipment_id"]
    filled = forward_fill(keyed, machine, "window_start", FEATURE_MEANS)
    scored = score_against_baseline(filled, machine, "avg_temp", "z_score_temp",
                                    "is_temp_anomaly", threshold, min_stddev)
    return scored.select(*FLAT_FEATURE_COLUMNS)


def to_feature_table(flat: DataFrame) -> DataFrame:
    """Flat features to the eight-column table with a ``time_window`` struct."""
    return flat.select(
        "equipment_id",
        F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end"))
        .alias("time_window"),
        *FEATURE_MEANS, "z_score_temp", "is_temp_anomaly")


def flatten_feature_table(table: DataFrame) -> DataFrame:
    """The eight-column table back to flat form."""
    return table.select(
        "equipment_id", F.col("time_window.start").alias("window_start"),
        F.col("time_window.end").alias("window_end"), *FEATURE_MEANS,
        "z_score_temp", "is_temp_anomaly")
