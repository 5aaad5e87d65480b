"""Exact duplicates, with the most frequent texts removed before any shuffle.

Texts are equal when they are identical after replacing each run of white
space by one space; a null text counts as empty.  Their SHA-256 digests are
compared.

A corpus usually holds a few texts in huge numbers (empty pages, error
messages, licences) and very many texts once or twice.  Grouping all digests
by a shuffle would send each frequent text's rows to one task.  So:

1. a Misra-Gries summary of the digests names the candidates for frequent
   texts (Spark's ``approx_top_k`` keeps such a summary of bounded size);
2. an ordinary aggregation over the candidates alone verifies their exact
   counts and the row that stays.  At most ``heavy`` winners are broadcast;
3. copies of winners are decided where they are read, and only the remaining
   digests, none of which is frequent, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigsense.llm.tables import SPACE, documents, field, packed, stored

HEAVY = 1000


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text with white-space runs made one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACE}]+", " "), 256)


def frequent_digests(digests: DataFrame, heavy: int = HEAVY) -> DataFrame:
    """The most frequent digests (at most ``heavy``) that occur more than once:
    (digest, heavy_keep, heavy_size), with exact sizes and smallest ids.

    ``digests`` has columns (id, digest) and is read twice."""
    summary = digests.agg(F.expr(f"approx_top_k(digest, {heavy}, {heavy * 16})").alias("top"))
    candidates = summary.select(F.explode("top.item").alias("digest"))
    return (digests.join(F.broadcast(candidates), "digest", "left_semi")
            .groupBy("digest").agg(F.min("id").alias("heavy_keep"), F.count("*").alias("heavy_size"))
            .where("heavy_size > 1"))


def _decided(rows: DataFrame, winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` (id, digest, ...) into copies that certainly go, because a
    winner with a smaller id exists, and the rest."""
    tagged = rows.join(F.broadcast(winners), "digest", "left")
    goes = F.col("heavy_size").isNotNull() & ~F.col("id").eqNullSafe(F.col("heavy_keep"))
    return tagged.where(goes), tagged.where(~goes)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                heavy: int = HEAVY) -> DataFrame:
    """One row per input row: ``id_col``, keep_id, group_size, kept, text_sha256.

    keep_id is the smallest id among equal texts (null only if all are null);
    exactly one row of each group is kept, also where rows or ids repeat.
    Other input columns are ignored; an empty table gives an empty result."""
    digests = stored(docs.select(docs[f"`{id_col}`"].alias("id"),
                                 text_digest(docs[f"`{text_col}`"]).alias("digest")), "text-digests")
    winners = stored(frequent_digests(digests, heavy), "frequent-digests")
    gone, rest = _decided(digests, winners)
    group = Window.partitionBy("digest")
    first = F.row_number().over(group.orderBy(F.col("id").asc_nulls_last()))
    rest = rest.select("id", "digest", (first == 1).alias("kept"),
                       F.min("id").over(group).alias("keep_id"),
                       F.coalesce("heavy_size", F.count("*").over(group)).alias("group_size"))
    gone = gone.select("id", "digest", F.lit(False).alias("kept"),
                       F.col("heavy_keep").alias("keep_id"), F.col("heavy_size").alias("group_size"))
    return gone.unionByName(rest).select(F.col("id").alias(id_col), "keep_id", "group_size", "kept",
                                         F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                heavy: int = HEAVY) -> DataFrame:
    """``docs`` without exact copies, all columns unchanged: of equal texts the
    row with the smallest id stays (a null id only if there is no other)."""
    digests = stored(docs.select(docs[f"`{id_col}`"].alias("id"),
                                 text_digest(docs[f"`{text_col}`"]).alias("digest")), "text-digests")
    winners = stored(frequent_digests(digests, heavy), "frequent-digests")
    rows = packed(docs).select("row", field(id_col).alias("id"),
                               text_digest(field(text_col)).alias("digest"))
    _, rest = _decided(rows, winners)
    first = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("id").asc_nulls_last()))
    return rest.withColumn("place", first).where("place = 1").select("row.*")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another one's text, and which of them stay."""
    return mark_copies(documents(spark, root))
