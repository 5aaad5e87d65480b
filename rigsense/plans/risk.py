"""Risk of a machine failing within the next days, from its failures and temperatures.

Each machine and day gets the chance of a failure in the ``HORIZON`` days that begin
with it, from what was known when the day began:

* the machine's own failure rate, drawn towards the fleet's while it has little history;
* whether it ran hot lately, ran as usual or sent nothing.  How much each of these
  changes the risk is learned: failures that did follow, over those expected from the
  rates alone, on earlier days whose outcome was known by then.

Readings are reduced to one row per machine and landing date; all else works on that
table.  Sums are taken over decimals, so the order of rows can not change a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigsense.functions import nan_to_null, utc_date
from rigsense.sources import read_equipment, read_maintenance_events, read_sensor_logs

HORIZON = 3
RECENT_DAYS = 2  # landing dates that count as lately
HOT_SHARE = 0.05  # how far above its own mean a machine runs hot
FLEET_WEIGHT_DAYS = 10  # days of fleet history that a machine's own rate starts from
EXACT = "decimal(28,9)"


def _over(keys: str | list[str], first: int | None, last: int) -> Window:
    """The rows of ``keys`` from ``first`` to ``last`` days away from a row's own day."""
    start = Window.unboundedPreceding if first is None else first
    return Window.partitionBy(keys).orderBy("_no").rangeBetween(start, last)


def daily_temperatures(raw_logs: DataFrame) -> DataFrame:
    """Sum and number of temperature readings per machine and landing date."""
    temp = nan_to_null(F.col("metrics.engine_temp_c")).try_cast(EXACT)
    return raw_logs.groupBy("equipment_id", F.col("file_date").try_cast("date").alias("day")).agg(
        F.sum(temp).alias("temp_sum"), F.count(temp).alias("temps"))


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def machine_days(machines: DataFrame, events: DataFrame, temperatures: DataFrame, first_day: str,
                 last_day: str) -> DataFrame:
    """One row per machine and day up to ``last_day``, with what was known before the
    day and whether a failure followed.  Days start with the first order, or with
    ``first_day`` when no order is older."""
    opened = events.where(F.col("failure_code").isNotNull()).groupBy(
        "equipment_id", utc_date("opened_at").alias("day")).agg(F.count(F.lit(1)).alias("failures"))
    first, end = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    start = F.lit(events.agg(F.least(F.min(utc_date("opened_at")), first)).first()[0])
    days = F.explode(F.sequence(start, F.date_add(end, HORIZON - 1), F.expr("interval 1 day")))
    grid = machines.select("equipment_id", days.alias("day"))
    rows = (grid.join(opened, ["equipment_id", "day"], "left").join(temperatures, ["equipment_id", "day"], "left")
            .withColumn("_no", F.unix_date("day")))
    lately, ever = _over("equipment_id", -RECENT_DAYS, -1), _over("equipment_id", None, -1)
    mean = {name: _share(F.sum("temp_sum").over(w), F.sum("temps").over(w)) for name, w in (("now", lately), ("usual", ever))}
    state = (F.when(mean["now"].isNull(), "silent").when(mean["now"] > mean["usual"] * (1 + HOT_SHARE), "hot")
             .otherwise("usual"))
    return rows.select(
        "equipment_id", "day", "_no", state.alias("state"),
        F.coalesce(F.sum("failures").over(ever), F.lit(0)).alias("earlier"),
        F.date_diff("day", start).alias("days_known"),
        (F.coalesce(F.sum("failures").over(_over("equipment_id", 0, HORIZON - 1)), F.lit(0)) > 0).alias("failed_soon"),
    ).where(F.col("day") <= end)


def score_risk(days: DataFrame) -> DataFrame:
    """Add ``risk`` to the rows of :func:`machine_days`."""
    fleet = days.groupBy("_no").agg(_share(F.sum("earlier") + 1, F.sum("days_known") + FLEET_WEIGHT_DAYS).alias("_fleet"))
    rate = (F.col("earlier") + F.col("_fleet") * FLEET_WEIGHT_DAYS) / (F.col("days_known") + FLEET_WEIGHT_DAYS)
    rated = days.join(fleet, "_no").withColumn("_rate", rate)
    expected = 1 - F.exp(-HORIZON * F.col("_rate"))
    known = _over("state", None, -HORIZON)  # days whose outcome lies before this one
    effect = rated.groupBy("state", "_no").agg(
        F.count_if("failed_soon").alias("_seen"), F.sum(expected.cast(EXACT)).alias("_expected")).select(
        "state", "_no", F.coalesce(_share(F.sum("_seen").over(known) + 1, F.sum("_expected").over(known) + 1), F.lit(1.0))
        .alias("_effect"))
    return rated.join(effect, ["state", "_no"]).withColumn("risk", 1 - F.exp(-HORIZON * F.col("_rate") * F.col("_effect")))


def failure_risk_scores(spark: SparkSession, root: str, first_day: str = "2026-06-15",
                        last_day: str = "2026-06-26") -> DataFrame:
    """Per registered machine and day, the estimated risk of a failure within three days
    and whether one followed, to plan maintenance before breakdowns."""
    days = machine_days(read_equipment(spark, root), read_maintenance_events(spark, root),
                        daily_temperatures(read_sensor_logs(spark, root)), first_day, last_day)
    return score_risk(days).where(F.col("day") >= F.lit(first_day).cast("date")).select(
        "equipment_id", "day", "risk", "failed_soon")
