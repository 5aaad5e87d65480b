"""One typed table of usable readings, kept up to date as raw files land.

Machines re-send whole hours, sometimes a day later, so the same reading can
arrive in several files.  Each micro-batch

1. is parsed, checked and committed once as *arrivals*, with the reason next to
   every row that can not be used (see :class:`CommittedBatches`);
2. merges its usable rows into the *readings*: only the event dates it touches
   are read, combined and published again (see :class:`PartitionVersions`).

Copies are counted in the table itself, so no state has to be kept per reading.
The publication names its batch; a batch replayed after a restart is not merged
twice.  A table belongs to one checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from rigsense import schemas
from rigsense.functions import nan_to_null, parse_event_time, plain_decimal, utc_date
from rigsense.operators.quality import log_quarantine_reason, vibration_quarantine_reason
from rigsense.session import join_path
from rigsense.sources import PartitionVersions
from rigsense.streaming.batches import CommittedBatches
from rigsense.streaming.quarantine import QUALITY, ROWS, by_quality
from rigsense.streaming.rollup import read_log_stream, read_vibration_stream

READING = schemas.COMPACTED_SCHEMA.names[:-1]
EVENT_DATE = "event_date"
DATE_PARTS = 64  # tasks that can share the readings of one date
_READING_FIELDS = schemas.COMPACTED_SCHEMA.fields[:-1]
TABLE_SCHEMA = StructType([*_READING_FIELDS, StructField("first_landed", DateType()), StructField("copies", LongType()),
                           StructField(EVENT_DATE, DateType())])
ARRIVAL_SCHEMA = StructType([*schemas.COMPACTED_SCHEMA.fields, StructField("time_text", StringType()),
                             StructField("vibration_text", StringType()), StructField("reason", StringType()),
                             StructField(QUALITY, StringType())])


def checked_readings(logs: DataFrame, vibration: DataFrame) -> DataFrame:
    """Raw rows of both feeds as typed readings, each with the reason it can not be used."""
    def checked(raw: DataFrame, feed: str, rule: Callable[..., Column], values: dict[str, Column]) -> DataFrame:
        return raw.withColumn("event_time", parse_event_time("timestamp")).select(
            F.lit(feed).alias("feed"), "event_time", "equipment_id", *[v.alias(name) for name, v in values.items()],
            F.col("file_date").try_cast("date").alias("file_date"), F.col("timestamp").alias("time_text"),
            rule(event_time=F.col("event_time")).alias("reason"))
    log_values = {name: nan_to_null(F.col("metrics")[field]) for field, name in schemas.LOG_METRICS.items()}
    text = F.col("vibration_hz")
    rows = checked(logs, "log", log_quarantine_reason, log_values).unionByName(
        checked(vibration, "vibration", vibration_quarantine_reason,
                {"vibration_hz": plain_decimal(text), "vibration_text": text}), allowMissingColumns=True)
    return by_quality(rows).select(*ARRIVAL_SCHEMA.names)


def _arrivals(spark: SparkSession, out_dir: str) -> CommittedBatches:
    return CommittedBatches(spark, join_path(out_dir, "arrivals"))


def _readings(spark: SparkSession, out_dir: str) -> PartitionVersions:
    return PartitionVersions(spark, join_path(out_dir, "readings"), EVENT_DATE)


def merge_batch(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that commits a batch of checked readings and
    merges the usable ones into the table."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrivals, table = _arrivals(spark, out_dir), _readings(spark, out_dir)
        arrivals.write(batch_id, {ROWS: batch}, split_by=QUALITY)
        if int(table.note() or -1) >= batch_id:
            return
        new = arrivals.read_batch(ROWS, batch_id, ARRIVAL_SCHEMA).where(F.col(QUALITY) == "clean").select(
            *READING, F.col("file_date").alias("first_landed"), F.lit(1).cast("long").alias("copies"),
            utc_date("event_time").alias(EVENT_DATE))
        # One value per calendar day of the batch, to open only those days' files.
        dates = [r[0] for r in new.select(EVENT_DATE).distinct().collect()]
        if dates:
            known = table.read(TABLE_SCHEMA).where(F.col(EVENT_DATE).isin(dates))
            # One shuffle for the merge and the files: copies share their part of a date.
            part = F.pmod(F.xxhash64("equipment_id", "event_time"), F.lit(DATE_PARTS)).alias("_part")
            merged = (known.unionByName(new).select("*", part).repartition(EVENT_DATE, "_part")
                      .groupBy(EVENT_DATE, "_part", *READING)
                      .agg(F.min("first_landed").alias("first_landed"), F.sum("copies").alias("copies")).drop("_part"))
            table.publish(merged, ["feed", "equipment_id", "event_time"], note=str(batch_id), dealt=True)
    return merge


def run_ingest(spark: SparkSession, log_folder: str, vibration_folder: str, out_dir: str, checkpoint: str,
               files_per_batch: int | None = None) -> None:
    """Take in every landed file not seen before: JSON Lines logs and headed CSV
    vibration readings under ``date=`` folders."""
    rows = checked_readings(read_log_stream(spark, log_folder, max_files_per_trigger=files_per_batch, landed=True),
                            read_vibration_stream(spark, vibration_folder, max_files_per_trigger=files_per_batch,
                                                  landed=True))
    (rows.writeStream.foreachBatch(merge_batch(out_dir)).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def ingested_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per usable reading, with its earliest landing date and number of copies."""
    return _readings(spark, out_dir).read(TABLE_SCHEMA).select(*READING, "first_landed", "copies")


def rejected_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows that can not be used, with their text as sent and the reason."""
    rows = _arrivals(spark, out_dir).read(ROWS, ARRIVAL_SCHEMA).where(F.col(QUALITY) == "quarantined")
    return rows.select("feed", "time_text", "equipment_id", "engine_temp", "hydraulic_psi", "rpm", "vibration_text",
                       "file_date", "reason")
