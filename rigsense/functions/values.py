"""Reading values: NaN handling and decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional minus, digits, optional point and digits, no spaces.
PLAIN_DECIMAL = r"^-?\d+(\.\d+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A NaN reading is a lost reading: NaN becomes null, other values pass."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_plain_decimal(text: str | Column) -> Column:
    return _col(text).rlike(PLAIN_DECIMAL)


def plain_decimal(text: str | Column) -> Column:
    """Decimal text to a double; null for empty, absent or any other text."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def usable_reading(c: str | Column) -> Column:
    """True when a numeric reading is present and not NaN."""
    v = _col(c)
    return v.isNotNull() & ~F.isnan(v)


def exact_mean(c: str | Column) -> Column:
    """Aggregate: the mean of the non-null values, exact when they are all
    equal.

    A floating-point average of n copies of 85.3 can come out as
    85.29999999999998 for some n and 85.3 for others; a stuck sensor would
    then show a tiny, meaningless deviation between hours instead of none.
    ``min``, ``max`` and ``avg`` are all partial aggregates, so this stays a
    single map-side-combined aggregation.
    """
    v = _col(c)
    return F.when(F.min(v) == F.max(v), F.min(v)).otherwise(F.avg(v))
