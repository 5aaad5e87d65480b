"""Scores and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def abs_zscore(value: str | Column, mean: str | Column, stddev: str | Column,
               min_stddev: float = 0.0) -> Column:
    """``|value - mean| / stddev``; null when any input is null or the
    deviation is at or below ``min_stddev`` (zero by default, so a constant
    series has no score instead of a division error)."""
    v, m, s = _col(value), _col(mean), _col(stddev)
    return F.when(s > F.lit(float(min_stddev)), F.abs(v - m) / s)


def flag_above(score: str | Column, threshold: float = 2.0) -> Column:
    """True when the score is strictly above the threshold; null with the score."""
    return _col(score) > F.lit(float(threshold))
