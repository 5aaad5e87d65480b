"""Aligning two rollups that arrive at different rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_join_key(df: DataFrame, nullable_key: str, side: str) -> DataFrame:
    # A null id gets a key of its own (side marker plus a hash of the row),
    # so it matches nothing and null-id rows spread over all partitions.
    own = F.concat(F.lit(f"\u0000{side}"),
                   F.xxhash64(*[F.col(c) for c in df.columns]).cast("string"))
    return df.withColumn("_jk", F.coalesce(F.col(nullable_key).cast("string"), own))


def align_feeds(left: DataFrame, right: DataFrame, keys: Sequence[str],
                nullable_key: str | None = "equipment_id") -> DataFrame:
    """Full outer equi-join on ``keys``; each key column appears once.

    Keys use plain equality, so rows whose ``nullable_key`` is null never
    match and each appears as its own row.  Such rows join on a key of their
    own instead of the null, which would hash every one of them to a single
    shuffle partition; each input is read once.
    """
    keys = list(keys)
    left_only = [c for c in left.columns if c not in keys]
    right_only = [c for c in right.columns if c not in keys]
    if nullable_key is None:
        return left.join(right, keys, "full").select(*keys, *left_only, *right_only)
    lk = _with_join_key(left, nullable_key, "l").alias("l")
    rk = _with_join_key(right, nullable_key, "r").alias("r")
    others = [k for k in keys if k != nullable_key]
    cond = F.col("l._jk") == F.col("r._jk")
    for k in others:
        cond = cond & (F.col(f"l.{k}") == F.col(f"r.{k}"))
    joined = lk.join(rk, cond, "full")
    key_cols = [F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in keys]
    return joined.select(*key_cols, *[F.col(f"l.{c}") for c in left_only],
                         *[F.col(f"r.{c}") for c in right_only])
