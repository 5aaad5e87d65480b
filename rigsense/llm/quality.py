"""Text statistics and a likelihood-ratio filter for text quality.

The filter compares two multinomial models over hashed word n-grams: one of
trusted text, one of the whole corpus.  A text scores the mean log-likelihood
ratio of its n-grams, so its length does not matter, and stays if the score
reaches a threshold.  Every text is decided by its own content alone; nothing
is drawn at random.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsense.llm.spans import let
from rigsense.llm.tables import SPACE, documents, labels

BUCKETS = 1 << 15
TRUSTED_ROWS = 20_000
THRESHOLD = -0.1
WINDOW = 8


def _ngrams(words: Column, buckets: int) -> Column:
    """Hashes of all words and all pairs of neighbours, as bucket numbers."""
    def both(w):
        singles = F.transform(w, lambda x: F.pmod(F.xxhash64(x), F.lit(buckets)).cast("int"))
        pairs = F.transform(F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))),
                            lambda x, i: F.pmod(F.xxhash64(F.get(w, i), x), F.lit(buckets)).cast("int"))
        return F.concat(singles, pairs)
    return let(words, both)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a run of ``WINDOW`` words that the text holds twice
    or more (runs are compared by 64-bit hash)."""
    def covered(windows):
        def among(ordered):
            same = F.filter(ordered, lambda x, i: F.get(ordered, i - 1)["hash"].eqNullSafe(x["hash"])
                            | F.get(ordered, i + 1)["hash"].eqNullSafe(x["hash"]))
            places = F.sort_array(F.transform(same, lambda x: x["at"]))
            def added(p):
                return F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW))))
            return F.aggregate(let(places, added), F.lit(0), lambda a, b: a + b)
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(ordered, among)).otherwise(F.lit(0))

    def windows(hashes):
        return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
                           lambda _, i: F.xxhash64(F.slice(hashes, i + 1, WINDOW)))
    return let(let(F.transform(words, lambda x: F.xxhash64(x)), windows), covered)


def ngram_weights(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Per bucket, the log ratio of its share of trusted text to its share of all
    text in ``docs``, both with add-one smoothing.

    ``docs`` has columns (id, text); ``trusted`` has the ids of trusted texts,
    few enough to broadcast.  The result has ``buckets`` numbers, whatever the
    size of the corpus."""
    words = F.regexp_extract_all("text", F.lit(f"[^{SPACE}]+"), F.lit(0))
    counts = (docs.join(F.broadcast(trusted.select("id", F.lit(1).alias("good"))), "id", "left")
              .select("good", F.explode(_ngrams(words, buckets)).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("all"), F.count("good").alias("good")).collect())
    every, good = [1] * buckets, [1] * buckets
    for row in counts:
        every[row["bucket"]] += row["all"]
        good[row["bucket"]] += row["good"]
    n_every, n_good = sum(every), sum(good)
    return [math.log(g / n_good) - math.log(e / n_every) for g, e in zip(good, every, strict=True)]


def score_quality(docs: DataFrame, weights: list[float], threshold: float = THRESHOLD,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict of every row: ``id_col``, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, llr, kept.

    A null text has no words and fails, as does any text under 20 words or with
    over 30 % of its words in repeated runs.  Other input columns are ignored."""
    text = docs[f"`{text_col}`"]
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n", -1), lambda x: x.rlike(f"[^{SPACE}]"))
    # One literal array: Spark folds the split and the cast when it plans the query.
    table = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")
    rows = docs.select(docs[f"`{id_col}`"].alias("id"), text.alias("text"),
                       F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[^{SPACE}]+"), F.lit(0)).alias("words"))
    total = F.aggregate(_ngrams(F.col("words"), len(weights)), F.lit(0.0), lambda a, b: a + F.get(table, b))
    stats = rows.select(
        "id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]+", "")), F.lit(0))
         .cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        (total / F.greatest(2 * F.size("words") - 1, F.lit(1))).alias("llr"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return stats.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", failed.alias("base_failed"), "llr",
                        (~failed & (F.col("llr") >= threshold)).alias("kept"))


def text_quality(spark: SparkSession, root: str, trusted_rows: int = TRUSTED_ROWS) -> DataFrame:
    """Quality statistics and verdict of every document.

    Documents labelled as good are the trusted text: at most ``trusted_rows`` of
    them, those with the smallest hashed ids.  All documents make up the corpus
    model."""
    docs = documents(spark, root)
    trusted = (labels(spark, root).where("quality = 1").select(F.col("doc_id").alias("id"))
               .orderBy(F.xxhash64("id"), "id").limit(trusted_rows))
    weights = ngram_weights(docs.select(F.col("doc_id").alias("id"), "text"), trusted)
    return score_quality(docs, weights)
