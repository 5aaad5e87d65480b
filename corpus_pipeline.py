"""From raw documents to tokens: the stages of preparing a training corpus.

``run(spark, root)`` reads the ``documents`` table and applies the stages in
order.  Each stage's result is written to the shared folder before the next one
reads it, so a lost executor never sets the work back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigsense.llm.bpe import token_digests
from rigsense.llm.exact_copies import drop_copies
from rigsense.llm.language import UNKNOWN, language_of, language_samples
from rigsense.llm.mixing import in_mixed_order
from rigsense.llm.simhash import drop_near_copies
from rigsense.llm.tables import documents, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language: those without text or without a letter."""
    return docs.where(language_of(F.col("text"), language_samples(docs))["lang"] != UNKNOWN)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the documents in an order that mixes the sources to their weights."""
    return in_mixed_order(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token counts and digests of what is left, with each document's ``place`` in
    the mix, from 0.

    Spark reads files by size, not by name, so the order of the mix is taken from
    the files that hold it: ``docs`` must come straight from them."""
    rows = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"),
                       F.col("_metadata.row_index").alias("row"))
    # Part numbers have leading zeros up to five digits; longer names come later.
    before = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.count("*").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    placed = rows.join(F.broadcast(files), "file").select("doc_id", "text", (F.col("start") + F.col("row")).alias("place"))
    return token_digests(placed, keep=["place"])


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_similar),
    ("source mixing", mix),
    ("token encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
