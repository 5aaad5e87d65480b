"""Reading the corpus tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsense.session import run_folder
from rigsense.sources.tables import table_path

# White space as a regular-expression class: space and tab to carriage return.
SPACE = r"\x20\x09-\x0D"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def pages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "pages"))


def labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "labels"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder shared by all executors and read it back.

    Later steps then start from files that survive a lost executor, and an
    expensive scan runs once however many steps use its result."""
    spark = df.sparkSession
    folder = run_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def packed(df: DataFrame) -> DataFrame:
    """All columns as one struct ``row``, so that working columns beside it can
    not clash with any input column."""
    return df.select(F.struct(*[df[f"`{name}`"] for name in df.columns]).alias("row"))


def field(name: str):
    """A column of the table that :func:`packed` packed."""
    return F.col("row").getField(name)
