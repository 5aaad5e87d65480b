from pyspark.sql import functions as F

from rigsense.llm.quality import ngram_weights, score_quality, text_quality
from rigsense.llm.tables import documents, labels
from tests.llm import brute

COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
TEXTS = ["", None, "one", "a b c d e f g h a b c d e f g h", "x " * 100, "x\n\nx\n \ny\nx", "#*$%&|<> é🙂\x0bü", " lead and trail \n",
         " ".join(str(n % 11) for n in range(60)), "w" * 100_000, "a b c d e f g h i " * 2 + "z"]


def check(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as words")
    got = {r["doc_id"]: r for r in score_quality(docs, [0.0] * 8).collect()}
    assert len(got) == len(texts)
    for n, text in enumerate(texts):
        want = brute.quality(text)
        assert tuple(got[n][c] for c in COLUMNS) == want, text
        assert got[n]["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert got[n]["kept"] == (not got[n]["base_failed"])


def test_statistics_of_odd_texts(spark):
    check(spark, TEXTS)


def test_statistics_of_documents(spark, small_root):
    check(spark, [r["text"] for r in documents(spark, small_root).where("n_chars < 6000").collect()])


def test_weights_favour_what_trusted_text_has(spark):
    docs = spark.createDataFrame([(1, "good words here"), (2, "bad stuff there"), (2, "bad stuff there"), (3, None)], "id long, text string")
    weights = ngram_weights(docs, spark.createDataFrame([(1,)], "id long"), 64)
    place = lambda word: spark.range(1).select(F.pmod(F.xxhash64(F.lit(word)), F.lit(64))).first()[0]
    assert len(weights) == 64 and weights[place("good")] > 0 > weights[place("bad")]
    assert set(ngram_weights(docs.limit(0), docs.select("id"), 8)) == {0.0}


def test_verdicts_agree_with_labels(spark, small_root):
    root = small_root.replace("sf0.001", "sf0.01")
    found = text_quality(spark, root).where("not base_failed").join(labels(spark, root), "doc_id")
    rates = {r["quality"]: r["rate"] for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("rate")).collect()}
    assert rates[1] > 0.99 and rates[0] < 0.5


def test_empty_table(spark):
    assert score_quality(spark.createDataFrame([], "doc_id long, text string"), [0.0]).count() == 0
