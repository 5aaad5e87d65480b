"""Session settings and the shared work folder.

Jobs that write (curated data, staging, versioned targets, streaming state)
place their files under a warehouse folder.  By default that folder lives in
the cluster's shared checkpoint directory (``spark.checkpoint.dir``), which on
a real cluster is a distributed file system visible to every executor; callers
can always pass an explicit folder instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job here relies on: instants are rendered in UTC, adaptive
# execution coalesces small shuffles and splits skewed join partitions at run
# time, and streaming state lives in RocksDB (off the JVM heap), since the
# hourly rollups keep one state row per machine-hour.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "rigsense", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create or return a session configured for the telemetry jobs.

    ``checkpoint_dir`` is used only when the cluster names no shared
    checkpoint folder of its own (``spark.checkpoint.dir``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_folder(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, or None when unset."""
    path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; the jobs write under it.

    It must be visible to every executor (a distributed file system on a
    cluster), so the library never invents a machine-local one.
    """
    path = checkpoint_folder(spark)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir (or pass checkpoint_dir to build_session) "
                           "to a folder shared by the driver and all executors")
    return path


def warehouse_root(spark: SparkSession) -> str:
    """Default folder for tables written by the jobs, unique to this application."""
    base = shared_folder(spark).rstrip("/")
    return f"{base}/rigsense-warehouse/{spark.sparkContext.applicationId}"


def join_path(*parts: str) -> str:
    """Join folder names without touching a URI scheme such as ``hdfs://``."""
    head, *rest = parts
    out = head.rstrip("/")
    for part in rest:
        out = f"{out}/{part.strip('/')}"
    return out


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system and path object for ``path``.  A path without a scheme
    belongs to the cluster's default file system, as it does for Spark's readers."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names directly under a folder, empty when it does not exist."""
    fs, hadoop_path = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file, complete or not at all: it is written under another
    name and then renamed.  Used to publish a completed version."""
    fs, target = _file_system(spark, path)
    folder, name = path.rsplit("/", 1)
    _, draft = _file_system(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    out = fs.create(draft, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(draft, target):
        raise FileExistsError(f"can not publish {path}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hadoop_path = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


@contextmanager
def open_file_per_value(spark: SparkSession, values: int) -> Iterator[None]:
    """Let partitioned writes inside keep a file open for each of up to ``values``
    partition values.  By default Spark sorts all rows of a task by that value first,
    to have one file open at a time, which needs memory for as many rows."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    # Spark begins to sort as soon as the limit is reached.
    spark.conf.set(name, str(max(values + 1, int(before))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def at_most_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Let shuffles inside have no more than ``partitions`` partitions.  A streaming query
    first started inside keeps its state in as many stores, also after a restart."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(partitions, int(before))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the warehouse for one run of a job."""
    return join_path(warehouse_root(spark), name, uuid.uuid4().hex)
