"""Carrying the last known value across gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(df: DataFrame, keys: Sequence[str], order_col: str,
                 cols: Sequence[str]) -> DataFrame:
    """Replace each null in ``cols`` with the latest earlier non-null value of
    the same column within ``keys``, ordered by ``order_col``.

    Gaps of any length are bridged; values before the first non-null stay
    null; non-null values never change; no rows are added.  Each column fills
    from its own history.  All columns share one window, so Spark evaluates
    them in a single sort per key.
    """
    w = (Window.partitionBy(*keys).orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})
