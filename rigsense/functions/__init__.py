"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions``, so they run inside whole-stage
generated code with no Python in the hot path.
"""

from rigsense.functions.time import (DAY_SECONDS, HOUR_SECONDS, bucket_start, epoch_seconds,
                                     format_utc_iso, hour_start, parse_event_time, time_bucket,
                                     utc_date, utc_day_end)
from rigsense.functions.values import (exact_mean, is_plain_decimal, nan_to_null, plain_decimal,
                                       usable_reading)
from rigsense.functions.scores import abs_zscore, flag_above

__all__ = [
    "DAY_SECONDS", "HOUR_SECONDS", "abs_zscore", "bucket_start", "epoch_seconds", "exact_mean",
    "flag_above",
    "format_utc_iso", "hour_start", "is_plain_decimal", "nan_to_null", "parse_event_time",
    "plain_decimal", "time_bucket", "usable_reading", "utc_date", "utc_day_end",
]
