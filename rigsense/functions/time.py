"""Event-time parsing, bucketing and formatting.

Raw time text is accepted in exactly three shapes:

* ``YYYY-MM-DDTHH:MM:SSZ``          - UTC
* ``YYYY-MM-DDTHH:MM:SS+HH:MM``     - explicit offset (either sign)
* ``YYYY-MM-DD HH:MM:SS``           - no zone, read as UTC

Anything else (other layouts, one-digit fields, impossible dates such as
June 31 or hour 25, junk) is not a time.  The shape is checked with a regular
expression and the calendar by Spark's strict parser, and the text always
carries its zone when parsed, so the result does not depend on the session
time zone.

Buckets and dates are computed from epoch seconds, which also keeps them
independent of the session zone: an hour or a day is always a UTC one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 86400

ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})\z"
SPACE_NO_ZONE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: str | Column, strict: bool = False) -> Column:
    """Raw time text to a TIMESTAMP instant, or null when it is not a time.

    The shape check admits only the three accepted layouts; the cast then
    checks the calendar (no June 31, hour 25 or second 60).  Text reaching the
    cast always names its zone, so the session zone never matters.

    With ``strict=True`` the expression raises an error on non-null text that
    does not parse, for pipelines that must stop on malformed input.
    """
    t = _col(text)
    normalized = (F.when(t.rlike(ISO_WITH_ZONE), t)
                  .when(t.rlike(SPACE_NO_ZONE), F.concat(t, F.lit("Z"))))
    parsed = normalized.try_cast("timestamp")
    if not strict:
        return parsed
    return F.when(t.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("malformed event time: "), t))
                  ).otherwise(parsed).cast("timestamp")


def epoch_seconds(ts: str | Column) -> Column:
    return F.unix_seconds(_col(ts))


def bucket_start(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned ``[start, start + seconds)`` bucket holding ``ts``."""
    s = epoch_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def hour_start(ts: str | Column) -> Column:
    return bucket_start(ts, HOUR_SECONDS)


def time_bucket(ts: str | Column, seconds: int) -> Column:
    """The bucket as the ``struct<start, end>`` the feature table stores."""
    start = bucket_start(ts, seconds)
    return F.struct(start.alias("start"),
                    F.timestamp_seconds(epoch_seconds(start) + F.lit(seconds)).alias("end"))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / F.lit(DAY_SECONDS)).cast("int"))


def utc_day_end(date: str | Column) -> Column:
    """The instant that ends a UTC date: midnight of the next day."""
    return F.timestamp_seconds((F.unix_date(_col(date)).cast("long") + 1) * F.lit(DAY_SECONDS))


def format_utc_iso(ts: str | Column) -> Column:
    """An instant as ``YYYY-MM-DDTHH:MM:SSZ`` text in UTC, whatever the session zone."""
    s = epoch_seconds(ts)
    day = F.date_from_unix_date(F.floor(s / F.lit(DAY_SECONDS)).cast("int"))
    sec_of_day = F.pmod(s, F.lit(DAY_SECONDS))
    return F.format_string(
        "%sT%02d:%02d:%02dZ",
        F.date_format(day, "yyyy-MM-dd"),
        (sec_of_day / 3600).cast("int"),
        (F.pmod(sec_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(sec_of_day, F.lit(60)).cast("int"),
    )
