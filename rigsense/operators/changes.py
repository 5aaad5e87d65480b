"""The row changes between two versions of a table, and applying them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REMOVED = ("delete", "update_before")


def row_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What turns ``old`` into ``new``: a row for each removed or added occurrence, with
    ``change``: insert (its key is not in ``old``), delete (its key is not in
    ``new``), or update_before and update_after.

    Rows are equal if all columns are, null to null and NaN to NaN.  Neither table
    needs unique keys."""
    columns = old.columns
    counted = old.withColumn("_n", F.lit(-1)).unionByName(new.withColumn("_n", F.lit(1))).groupBy(*columns).agg(
        F.sum("_n").alias("_more"), F.max(F.col("_n") < 0).alias("_old"), F.max(F.col("_n") > 0).alias("_new"))
    same_key = Window.partitionBy(*keys)
    keyed = counted.withColumns({side: F.max(side).over(same_key) for side in ("_old", "_new")}).where("_more <> 0")
    change = (F.when(F.col("_more") > 0, F.when(F.col("_old"), "update_after").otherwise("insert"))
              .otherwise(F.when(F.col("_new"), "update_before").otherwise("delete")))
    return keyed.select(F.explode(F.array_repeat(change, F.abs("_more").cast("int"))).alias("change"), *columns)


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """``old`` without the removed and with the added rows of ``changes``."""
    removed = F.col("change").isin(*REMOVED)
    return old.exceptAll(changes.where(removed).select(*old.columns)).unionByName(
        changes.where(~removed).select(*old.columns))


def assert_same_rows(left: DataFrame, right: DataFrame) -> None:
    """Raise if the tables differ in any row or in how often they hold it."""
    differing = row_changes(left, right, left.columns[:1]).limit(1).collect()
    if differing:
        raise ValueError(f"tables differ: {differing[0].asDict()}")
