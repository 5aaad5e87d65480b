"""Tables that change by publishing new files, never by deleting old ones.

Parquet has no transactions, and overwriting a path while reading it destroys
the data.  The tables here therefore only ever add folders and publish them
with a small commit marker written after all data files:

* :class:`VersionedTable` - the whole table is replaced by a new version
  ``v=<n>``; readers take the newest committed one.
* :class:`PartitionVersions` - selected partitions are replaced: a write adds
  ``<partition>=<value>/v=<n>`` folders for the partitions it holds, and
  readers take, per partition, the newest committed version.
* :func:`reload_table` - a named catalog table re-pointed at a newly
  published version, so no row of an earlier load is visible any more.

A run that stops midway leaves its folders without a marker; readers never
see them, the previous state stays readable, and the next run simply takes
the next version number.  One writer per table at a time is assumed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rigsense.session import join_path, list_dir, path_exists, read_marker, write_marker

COMMIT_MARKER = "_COMMITTED"
_VERSION_DIR = re.compile(r"^v=(\d+)$")
# Spark's job-level _SUCCESS file would be rewritten by every append into a
# shared root; commit markers replace it.
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def _versions_in(spark: SparkSession, path: str) -> list[int]:
    out = []
    for name in list_dir(spark, path):
        m = _VERSION_DIR.match(name)
        if m:
            out.append(int(m.group(1)))
    return sorted(out)


class VersionedTable:
    """A table stored as numbered, atomically published Parquet versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        return _versions_in(self.spark, self.path)

    def version_path(self, version: int) -> str:
        return join_path(self.path, f"v={version:08d}")

    def committed_versions(self) -> list[int]:
        return [v for v in self._versions()
                if path_exists(self.spark, join_path(self.version_path(v), COMMIT_MARKER))]

    def current_version(self) -> int | None:
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no published version under {self.path}")
        return self.spark.read.parquet(self.version_path(version))

    def current_path(self) -> str:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no published version under {self.path}")
        return self.version_path(version)

    def note(self) -> str | None:
        """The note stored with the current version, if any."""
        version = self.current_version()
        if version is None:
            return None
        return read_marker(self.spark, join_path(self.version_path(version), COMMIT_MARKER))

    def write_pending(self, df: DataFrame) -> int:
        """Write ``df`` as the next version without publishing it.

        ``df`` may read the current version: the new one goes to a new folder.
        """
        existing = self._versions()
        version = (existing[-1] + 1) if existing else 1
        df.write.mode("errorifexists").parquet(self.version_path(version))
        return version

    def read_pending(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.version_path(version))

    def commit(self, version: int, note: str = "") -> None:
        """Publish a written version; readers see it from now on."""
        write_marker(self.spark, join_path(self.version_path(version), COMMIT_MARKER), note)

    def publish(self, df: DataFrame, note: str = "") -> int:
        """Write ``df`` as the next version and publish it; returns its number."""
        version = self.write_pending(df)
        self.commit(version, note)
        return version


class PartitionVersions:
    """A table partitioned by one column whose partitions are replaced one by
    one: writing rows of some partition values publishes new versions of just
    those partitions and leaves every other partition as it was."""

    def __init__(self, spark: SparkSession, path: str, partition_col: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_col = partition_col
        self.commits = join_path(self.path, "_commits")

    def _committed(self) -> set[int]:
        return set(_versions_in(self.spark, self.commits))

    def note(self) -> str | None:
        """The note stored with the latest publication, if any."""
        committed = self._committed()
        return read_marker(self.spark, join_path(self.commits, f"v={max(committed)}")) if committed else None

    def publish(self, df: DataFrame, cluster_by: Sequence[str] = (), note: str = "", dealt: bool = False) -> int:
        """Write ``df``'s partitions as a new version and publish them.  ``dealt`` says that
        each task has rows of few partitions already, which saves a shuffle."""
        used = self._committed() | {
            v for name in list_dir(self.spark, self.path) if name.startswith(f"{self.partition_col}=")
            for v in _versions_in(self.spark, join_path(self.path, name))}
        version = max(used, default=0) + 1
        cols = [self.partition_col, *cluster_by]
        rows = df if dealt else df.hint("rebalance", self.partition_col)
        (rows.sortWithinPartitions(*cols)
         .withColumn("v", F.lit(version))
         .write.mode("append").options(**_NO_SUCCESS_FILE)
         .partitionBy(self.partition_col, "v").parquet(self.path))
        write_marker(self.spark, join_path(self.commits, f"v={version}"), note)
        return version

    def current_paths(self) -> list[str]:
        """The folder of each partition's newest committed version."""
        committed = self._committed()
        paths = []
        for name in list_dir(self.spark, self.path):
            if not name.startswith(f"{self.partition_col}="):
                continue
            part = join_path(self.path, name)
            live = [v for v in _versions_in(self.spark, part) if v in committed]
            if live:
                paths.append(join_path(part, f"v={max(live)}"))
        return paths

    def read(self, schema: StructType | None = None) -> DataFrame:
        """The current rows.  With ``schema``, a table without any partition reads
        as empty; otherwise that is an error."""
        paths = self.current_paths()
        if not paths and schema is not None:
            return self.spark.createDataFrame([], schema)
        if not paths:
            raise FileNotFoundError(f"no published partition under {self.path}")
        return self.spark.read.option("basePath", self.path).parquet(*paths).drop("v")


def reload_table(df: DataFrame, table: str, versions_path: str) -> int:
    """Truncate and reload a named table: publish ``df`` as a new version under
    ``versions_path`` and point the external table ``table`` at it, so no row
    of an earlier load stays visible.  Returns the version number.

    Earlier versions stay on storage until the platform's retention removes
    them; the table itself never shows them again.
    """
    store = VersionedTable(df.sparkSession, versions_path)
    version = store.publish(df)
    point_table(df.sparkSession, table, store.version_path(version))
    return version


def point_table(spark: SparkSession, table: str, location: str) -> None:
    """Let the external table ``table`` show the files at ``location``."""
    if spark.catalog.tableExists(table):
        existing = spark.catalog.getTable(table)
        if (existing.tableType or "").upper() != "EXTERNAL":
            raise ValueError(f"{table} is a managed table; staging tables here are external")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=location, source="parquet")
