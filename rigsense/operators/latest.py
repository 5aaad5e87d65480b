"""Pairing each row with the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigsense.functions import bucket_start, epoch_seconds

SLOT_SECONDS = 3600


def with_latest_before(rows: DataFrame, others: DataFrame, key: str, time_col: str, values: Sequence[str],
                       within: int, matched_time: str) -> DataFrame:
    """``rows`` with the ``values`` of the latest row of ``others`` that has the same
    ``key`` and is at most ``within`` seconds older, and its time as
    ``matched_time``; all null if there is none.

    Both tables are cut into slots of time, and the last row of each slot also counts
    in the next one.  A row then finds its partner in its own slot, so the rows of a
    busy machine spread over all its slots and no pairs are made.  ``others`` has one
    row per key and time at most; rows without a key or time are not matched."""
    slot_seconds = max(SLOT_SECONDS, within)
    slot = bucket_start(time_col, slot_seconds)
    other = others.where(F.col(key).isNotNull() & F.col(time_col).isNotNull()).select(
        key, slot.alias("_slot"), F.struct(F.col(time_col).alias("time"), *values).alias("_other"))
    carried = other.groupBy(key, "_slot").agg(F.max_by("_other", "_other.time").alias("_other")).withColumn(
        "_slot", F.timestamp_seconds(epoch_seconds("_slot") + slot_seconds))
    both = rows.select(key, slot.alias("_slot"), F.struct(*rows.columns).alias("_row"), F.col(time_col).alias("_at")) \
        .unionByName(other.unionByName(carried).withColumn("_at", F.col("_other.time")), allowMissingColumns=True)
    # At equal times the other table's row comes first.
    before = Window.partitionBy(key, "_slot").orderBy("_at", F.col("_row").isNotNull())
    latest = F.last("_other", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    near = both.withColumn("_other", latest).where("_row is not null").withColumn(
        "_other", F.when(F.col(key).isNotNull() & (epoch_seconds("_at") - epoch_seconds("_other.time") <= within), F.col("_other")))
    return near.select("_row.*", F.col("_other.time").alias(matched_time), *[F.col(f"_other.{v}").alias(v) for v in values])
