"""Operating sessions, telemetry gaps and consecutive runs.

Sessionizing raw readings needs an ordered pass per machine.  A plain window
partitioned by machine would put every reading of a machine in one task, and
one machine may send a third of all rows.  The pass here is bounded instead:

1. readings collapse to one row per machine and event second (count, sums)
   with map-side partial aggregation;
2. gaps are found with ``lag`` inside ``(machine, UTC day)`` partitions, at
   most 86,400 rows each, however many raw rows there are;
3. each day's seconds collapse to pieces, the runs without a long gap;
4. one window over a machine's few pieces joins those that continue across
   midnight, and sessions aggregate from the pieces.

The readings are scanned once, and nothing is joined or written in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigsense.functions import DAY_SECONDS, HOUR_SECONDS, epoch_seconds


def sessionize(readings: DataFrame, id_col: str, time_col: str, value_col: str,
               max_gap_seconds: int = 600) -> DataFrame:
    """One row per session: a new session starts when the gap to the previous
    reading of the same id exceeds ``max_gap_seconds``.

    Output: ``id_col``, ``session_start``, ``session_end``, ``readings``
    (rows, repeats included) and ``mean_value`` of non-null ``value_col``.
    """
    # Rows without a time form a null second dropped by a count after the
    # aggregation, so the time is computed once per row.
    per_sec = (readings.where(F.col(id_col).isNotNull())
               .groupBy(F.col(id_col).alias("_id"), epoch_seconds(time_col).alias("_sec"))
               .agg(F.count(F.lit(1)).alias("_n"), F.sum(value_col).alias("_vsum"),
                    F.count(value_col).alias("_vcnt"), F.count(time_col).alias("_timed"))
               .where(F.col("_timed") > 0).drop("_timed")
               .withColumn("_day", F.floor(F.col("_sec") / F.lit(DAY_SECONDS))))
    gap = F.lit(max_gap_seconds)
    in_day = Window.partitionBy("_id", "_day").orderBy("_sec")
    after_gap = (F.col("_sec") - F.lag("_sec").over(in_day)) > gap
    pieces = (per_sec.withColumn("_new", F.coalesce(after_gap, F.lit(False)).cast("int"))
              .withColumn("_piece", F.sum("_new").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("_id", "_day", "_piece")
              .agg(F.min("_sec").alias("_first"), F.max("_sec").alias("_last"),
                   *[F.sum(c).alias(c) for c in ("_n", "_vsum", "_vcnt")]))
    by_id = Window.partitionBy("_id").orderBy("_first")
    opens = F.coalesce((F.col("_first") - F.lag("_last").over(by_id)) > gap, F.lit(True))
    numbered = (pieces.withColumn("_opens", opens.cast("int"))
                .withColumn("_session", F.sum("_opens").over(by_id.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy("_id", "_session").agg(
        F.timestamp_seconds(F.min("_first")).alias("session_start"),
        F.timestamp_seconds(F.max("_last")).alias("session_end"),
        F.sum("_n").cast("long").alias("readings"),
        F.try_divide(F.sum("_vsum"), F.sum("_vcnt")).alias("mean_value"))
        .select(F.col("_id").alias(id_col), "session_start", "session_end", "readings",
                "mean_value"))


def hour_gaps(hours: DataFrame, id_col: str, start_col: str) -> DataFrame:
    """Runs of missing hours strictly between two reported hours of an id.

    ``hours`` holds one row per reported ``(id, hour start)``; per-id windows
    run over hourly rows, bounded by the hours in the data's span.
    """
    w = Window.partitionBy(id_col).orderBy(start_col)
    nxt = F.lead(start_col).over(w)
    with_next = hours.select(id_col, start_col, nxt.alias("_next"))
    missing = ((epoch_seconds("_next") - epoch_seconds(start_col)) / F.lit(HOUR_SECONDS)
               - 1).cast("long")
    return (with_next.where(F.col("_next").isNotNull())
            .select(F.col(id_col),
                    F.timestamp_seconds(epoch_seconds(start_col) + F.lit(HOUR_SECONDS))
                    .alias("gap_start"),
                    F.col("_next").alias("gap_end"), missing.alias("missing_hours"))
            .where(F.col("missing_hours") > 0))


def consecutive_runs(rows: DataFrame, id_col: str, start_col: str, step_seconds: int,
                     aggs: list[Column]) -> DataFrame:
    """Group rows of an id whose starts are consecutive steps (gaps and islands)."""
    step_no = (epoch_seconds(start_col) / F.lit(step_seconds)).cast("long")
    w = Window.partitionBy(id_col).orderBy(start_col)
    islands = rows.withColumn("_island", step_no - F.row_number().over(w))
    return islands.groupBy(id_col, "_island").agg(*aggs).drop("_island")
