"""Streaming quarantine: route arriving log rows to a clean table or a
quarantine as they land.

Each micro-batch is classified and written once, split by a ``quality`` column
into a folder of clean and one of quarantined rows.  Both belong to one committed
batch (see :class:`rigsense.streaming.batches.CommittedBatches`), so a batch
replayed after a restart is written once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from rigsense import schemas
from rigsense.operators.quality import classify, log_quarantine_reason
from rigsense.streaming.batches import CommittedBatches
from rigsense.streaming.rollup import read_log_stream

QUARANTINE_COLUMNS = ["timestamp", "equipment_id", "file_date", "reason"]


ROWS = "rows"
QUALITY = "quality"
ROUTED_SCHEMA = StructType([*schemas.SENSOR_LOGS_SCHEMA.fields, StructField("reason", StringType()),
                            StructField(QUALITY, StringType())])


def by_quality(classified: DataFrame) -> DataFrame:
    """Rows with a ``quality`` column: ``clean`` without a reason, else ``quarantined``."""
    return classified.withColumn(QUALITY, F.when(F.col("reason").isNull(), "clean").otherwise("quarantined"))


def quarantine_batch_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        CommittedBatches(batch.sparkSession, out_dir).write(
            batch_id, {ROWS: by_quality(classify(batch, log_quarantine_reason))}, split_by=QUALITY)
    return write


def start_quarantine(raw_logs: DataFrame, out_dir: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    writer = (raw_logs.writeStream.foreachBatch(quarantine_batch_writer(out_dir))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_quarantine(spark: SparkSession, source_folder: str, out_dir: str, checkpoint: str,
                   file_glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    stream = read_log_stream(spark, source_folder, file_glob, max_files_per_trigger)
    start_quarantine(stream, out_dir, checkpoint).awaitTermination()


def _routed(spark: SparkSession, out_dir: str, quality: str) -> DataFrame:
    return CommittedBatches(spark, out_dir).read(ROWS, ROUTED_SCHEMA).where(F.col(QUALITY) == quality)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return _routed(spark, out_dir, "quarantined").select(*QUARANTINE_COLUMNS)


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    return _routed(spark, out_dir, "clean").select(*schemas.SENSOR_LOGS_SCHEMA.names)
