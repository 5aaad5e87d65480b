"""Moving fields between nested structs and flat columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_fields(df: DataFrame, fields: Mapping[str, str], drop: tuple[str, ...] = ()) -> DataFrame:
    """Add one column per entry of ``fields`` (output name -> dotted path such
    as ``"metrics.engine_temp_c"``) and drop the ``drop`` columns.  A null
    struct gives null fields."""
    out = df.withColumns({name: F.col(path) for name, path in fields.items()})
    return out.drop(*drop) if drop else out


def nest_fields(df: DataFrame, structs: Mapping[str, Mapping[str, str]],
                drop_sources: bool = True) -> DataFrame:
    """Pack flat columns into structs: ``{"metrics": {"engine_temp_c": "engine_temp"}}``
    makes a ``metrics`` struct whose ``engine_temp_c`` field is the
    ``engine_temp`` column."""
    out = df.withColumns({name: F.struct(*[F.col(src).alias(field)
                                           for field, src in members.items()])
                          for name, members in structs.items()})
    if drop_sources:
        used = {src for members in structs.values() for src in members.values()}
        out = out.drop(*[c for c in used if c not in structs])
    return out
