from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from rigsense.llm.language import (
    CrossParser, identify_languages, language_of, language_samples, suffix_automaton)
from rigsense.llm.tables import documents

SAMPLES = (("aa", "abracadabra cat sat on the mat"), ("bb", "xyzzy plugh quux wibble wobble xyzzy"))


def plain_phrases(text, sample):
    """Longest matches from left to right, by looking each one up."""
    count = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in sample:
            end += 1
        at, count = end, count + 1
    return count


def test_automaton_accepts_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 2, 1, 2, 1, 1]
    table = suffix_automaton(text, 3)
    parts = {tuple(text[i:j]) for i in range(10) for j in range(i + 1, 11)}
    for n in range(1, 6):
        for word in np.ndindex(*[2] * n):
            state = 0
            for c in word:
                state = table[state, c + 1] if state >= 0 else -1
            assert (state >= 0) == (tuple(c + 1 for c in word) in parts)


def test_phrases_equal_longest_matches():
    parser = CrossParser(SAMPLES)
    texts = ["the cat sat", "xyzzy quux", "abra wobble", "matmatmat", "zzz", "q", "", "é ü"]
    counts, _ = parser.phrases(texts)
    for text, row in zip(texts[:6], counts, strict=False):
        assert row.tolist() == [plain_phrases(text, sample) for _, sample in SAMPLES], text
    assert counts[6].tolist() == [0, 0]


def test_every_letter_of_the_samples_counts():
    import random
    rng = random.Random(1)
    # Invented strings of many different letters, not real text.
    samples = tuple((name, "".join(chr(rng.randrange(at, at + 300)) for _ in range(2000)))
                    for name, at in (("aa", 0x4E00), ("bb", 0x4F00), ("cc", 0xAC00)))
    texts = [sample[at:at + 5] + other[at:at + 3] for _, sample in samples for _, other in samples for at in range(0, 1990, 90)]
    parser = CrossParser(samples)
    counts, _ = parser.phrases(texts)
    assert counts.tolist() == [[plain_phrases(text, sample) for _, sample in samples] for text in texts]
    assert parser.predict([sample[50:90] for _, sample in samples])[0] == ["aa", "bb", "cc"]


def test_odd_texts(spark):
    rows = [(0, None), (1, ""), (2, "12 !! 34"), (3, "THE!! CAT## sat***"), (4, "quux " * 300_000), (5, "xy"), (6, "漢字"), (3, "THE CAT")]
    got = spark.createDataFrame(rows, "id long, text string").select("id", language_of(F.col("text"), SAMPLES).alias("f"))
    found = {r["id"]: r["f"] for r in got.collect()}
    assert [found[n]["lang"] for n in range(6)] == ["und", "und", "und", "aa", "bb", "bb"]
    assert found[6]["lang"] in ("aa", "bb")
    assert all(0 <= f["score"] <= 1 for f in found.values())


def test_held_out_documents_are_identified(spark, small_root):
    docs = documents(spark, small_root.replace("sf0.001", "sf0.01"))
    found = identify_languages(docs).join(docs.select("doc_id", "lang", "n_chars"), "doc_id").where("held_out and n_chars > 40")
    right = Counter(r["lang"] == r["lang_pred"] for r in found.collect())
    assert right[True] >= 0.98 * right.total() > 100


def test_held_out_labels_are_never_read(spark, small_root):
    docs = documents(spark, small_root)
    blind = docs.withColumn("lang", F.when(F.crc32(F.col("doc_id").cast("string")) % 5 != 0, F.col("lang")))
    assert sorted(identify_languages(docs).collect()) == sorted(identify_languages(blind).collect())


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "text", None), (None, "text", None)], "doc_id long, text string, lang string")
    assert {r["lang_pred"] for r in identify_languages(docs).collect()} == {"und"}
    assert identify_languages(docs.limit(0)).count() == 0
    assert language_samples(docs) == ()
