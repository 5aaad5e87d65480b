"""Exactly-once micro-batch output without deleting anything.

Spark replays the last micro-batch of a restarted query if it was not yet in
the checkpoint's commit log, with the same batch id and the same rows.  A
sink made idempotent by overwriting would delete what the earlier attempt
wrote; this one never does.  Each attempt writes to its own folder
``batch_id=<n>/attempt=<uuid>`` and a marker in ``_commits``, written last,
names both, so one listing of that folder tells what to read.  A replayed batch
that has a marker is skipped; an attempt that died before its marker is never read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rigsense.session import join_path, list_dir, open_file_per_value, write_marker

BATCH_COL = "batch_id"
SPLIT_VALUES = 2  # written without sorting; more values are written too
_MARKER = re.compile(r"^batch_id=(\d+),attempt=(\w+)$")


class CommittedBatches:
    """Folders of micro-batch output, one or more named parts per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.commits = join_path(self.path, "_commits")

    def write(self, batch_id: int, parts: Mapping[str, DataFrame], split_by: str | None = None) -> bool:
        """Write each named part of a batch and commit them together; returns
        False when the batch was already committed by an earlier attempt.
        ``split_by`` names a column whose values get a folder each, so readers of
        one value skip the others."""
        if batch_id in self.committed():
            return False
        attempt = uuid.uuid4().hex
        for name, df in parts.items():
            with open_file_per_value(df.sparkSession, SPLIT_VALUES):
                df.write.mode("errorifexists").partitionBy(*[split_by] if split_by else []).parquet(
                    join_path(self.path, name, f"{BATCH_COL}={batch_id}", f"attempt={attempt}"))
        write_marker(self.spark, join_path(self.commits, f"{BATCH_COL}={batch_id},attempt={attempt}"))
        return True

    def committed(self) -> dict[int, str]:
        """The attempt to read for each committed batch."""
        found = [_MARKER.match(name) for name in list_dir(self.spark, self.commits)]
        return {int(m[1]): m[2] for m in found if m}

    def _read(self, part: str, attempts: Mapping[int, str], schema: StructType | None) -> DataFrame:
        base = join_path(self.path, part)
        reader = self.spark.read.option("basePath", base)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*[join_path(base, f"{BATCH_COL}={b}", f"attempt={a}")
                                for b, a in sorted(attempts.items())]).drop("attempt")

    def read(self, part: str, schema: StructType | None = None, after: int = -1) -> DataFrame:
        """The rows of one part from all committed batches later than ``after``, with
        a ``batch_id`` column.  With ``schema``, no batch or batches without rows read
        as empty."""
        attempts = {b: a for b, a in self.committed().items() if b > after}
        if attempts:
            return self._read(part, attempts, schema)
        if schema is None:
            raise FileNotFoundError(f"no committed batch under {self.path}")
        return self.spark.createDataFrame([], schema)

    def read_batch(self, part: str, batch_id: int, schema: StructType) -> DataFrame:
        """The rows of one part of one committed batch."""
        return self._read(part, {batch_id: self.committed()[batch_id]}, schema).drop(BATCH_COL)
