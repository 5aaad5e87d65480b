"""Data-quality rules for the raw feeds.

A row is quarantined for the first rule it fails, in this order:

* ``null_id``     - the id is null or blank;
* ``bad_time``    - the time text is null or not one of the accepted shapes;
* ``out_of_span`` - the time is before the fleet's first possible date or
                    after the end of the row's landing date;
* ``no_metrics`` (logs) - no usable reading: ``metrics`` is null or all three
                    readings are null or NaN;
* ``bad_value`` (vibration) - the value text is present, non-empty and not a
                    plain decimal (an empty or absent value is a clean null).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructType

from rigsense.functions import (is_plain_decimal, parse_event_time, usable_reading,
                                utc_day_end)

# Readings before this date cannot come from the current fleet.
EARLIEST_EVENT = "2026-01-01"


def _span_failure(event_time: Column, file_date_text: Column, earliest: str) -> Column:
    landing_end = utc_day_end(file_date_text.try_cast("date"))
    floor = F.to_timestamp(F.lit(f"{earliest}T00:00:00Z"), "yyyy-MM-dd'T'HH:mm:ssXXX")
    return (event_time < floor) | (event_time > landing_end)


def log_quarantine_reason(earliest: str = EARLIEST_EVENT,
                          event_time: Column | None = None) -> Column:
    """The first failing rule of a raw log row, or null for a clean row.

    ``event_time`` is the parsed time when the caller has it already."""
    t = parse_event_time("timestamp") if event_time is None else event_time
    m = F.col("metrics")
    readings = [m.getField(f) for f in ("engine_temp_c", "hydraulic_psi", "rpm")]
    any_usable = (usable_reading(readings[0]) | usable_reading(readings[1])
                  | usable_reading(readings[2]))
    return (F.when(F.col("equipment_id").isNull() | (F.trim("equipment_id") == ""), F.lit("null_id"))
            .when(t.isNull(), F.lit("bad_time"))
            .when(_span_failure(t, F.col("file_date"), earliest), F.lit("out_of_span"))
            .when(m.isNull() | ~F.coalesce(any_usable, F.lit(False)), F.lit("no_metrics")))


def vibration_quarantine_reason(earliest: str = EARLIEST_EVENT,
                                event_time: Column | None = None) -> Column:
    """The first failing rule of a raw vibration row, or null for a clean row."""
    t = parse_event_time("timestamp") if event_time is None else event_time
    v = F.col("vibration_hz")
    return (F.when(F.col("equipment_id").isNull() | (F.trim("equipment_id") == ""), F.lit("null_id"))
            .when(t.isNull(), F.lit("bad_time"))
            .when(_span_failure(t, F.col("file_date"), earliest), F.lit("out_of_span"))
            .when(v.isNotNull() & (v != "") & ~is_plain_decimal(v), F.lit("bad_value")))


def classify(raw: DataFrame, rule: Callable[..., Column],
             earliest: str = EARLIEST_EVENT) -> DataFrame:
    """Raw rows with a ``reason`` column, null for clean rows.

    The time is parsed once, in its own projection, and the rule reads it
    from there; Spark keeps the two projections apart rather than copying
    the parse into each branch of the rule."""
    with_time = raw.withColumn("_event_time", parse_event_time("timestamp"))
    return (with_time.withColumn("reason", rule(earliest, F.col("_event_time")))
            .drop("_event_time"))


def _leaves(value: Column, kind: DataType) -> Iterator[Column]:
    """What tells two values apart, as columns of simple types."""
    if isinstance(kind, StructType):
        yield value.isNull()
        for field in kind:
            yield from _leaves(value.getField(field.name), field.dataType)
    else:
        # The two floating-point zeros are equal.
        yield value + F.lit(0.0) if isinstance(kind, DoubleType) else value


def row_digest(df: DataFrame, cols: Sequence[str]) -> Column:
    """128 bits of the SHA-256 of the values of ``cols`` (texts, numbers, dates and
    structs of them): equal for equal rows, nulls equal to nulls."""
    leaves = [leaf.cast("string") for c in cols for leaf in _leaves(df[c], df.schema[c].dataType)]
    # Each text follows its length, so no two rows give the same text.
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in leaves]
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


def copies_per_group(df: DataFrame, group_cols: list[str], row_cols: list[str]) -> DataFrame:
    """Rows that occur more than once (all ``row_cols`` equal, nulls equal),
    summarised per ``group_cols``: ``distinct_rows`` repeated rows and
    ``extra_rows`` occurrences beyond the first of each.

    Rows are told apart by a digest, so the shuffle carries no whole rows.  It deals
    them out by digest before any count: copies are rare, so counting before it would
    hold almost every row in memory.  A machine sending a third of all rows never lands
    in one task.
    """
    digests = df.select(*group_cols, row_digest(df, row_cols).alias("_row")).repartition("_row")
    per_row = digests.groupBy(*group_cols, "_row").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return per_row.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("_n") - 1).cast("long").alias("extra_rows"))
