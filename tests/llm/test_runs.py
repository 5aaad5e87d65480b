import random

import pytest

from rigsense.llm.periodic_runs import drop_repeats, find_runs, text_runs
from tests.llm.brute import words


def plain_runs(text, min_words):
    """All runs by comparing each word with the one a period before."""
    found, n = [], len(text)
    for period in range(1, n // 3 + 1):
        i = period
        while i < n:
            start = i - period
            while i < n and text[i] == text[i - period]:
                i += 1
            length = i - start
            shorter = any(all(text[start + k] == text[start + k - p] for k in range(p, length)) for p in range(1, period))
            if length >= max(min_words, 3 * period) and not shorter:
                found.append((start, length, period))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(text, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(text) if i not in dropped)


@pytest.mark.parametrize("min_words", [6, 9, 24])
def test_runs_equal_plain_search(min_words):
    rng = random.Random(min_words)
    for _ in range(600):
        letters, text = "abcde"[:rng.choice([1, 2, 3, 5])], []
        while len(text) < rng.randrange(1, 150):
            text += rng.choices(letters, k=rng.randrange(1, 14)) * rng.choice([1, 1, 2, 3, 4, 7])
        n, runs, rest = text_runs(" ".join(text).encode(), min_words, 3)
        assert (n, runs) == (len(text), plain_runs(text, min_words))
        assert rest.decode() == without_repeats(text, runs)


def test_long_text_with_one_period():
    assert text_runs(b"a b c d e f g " * 30_000, 24, 3)[1] == [(0, 210_000, 7)]


def test_odd_rows(spark):
    again = "x y\x1cz b\t" * 12
    docs = spark.createDataFrame([(1, None), (None, again), (3, ""), (3, " \n"), (4, " one  two\n")], "runs int, text string")
    got = [r["f"] for r in docs.select(find_runs(docs["text"]).alias("f")).collect()]
    assert [f["n_words"] for f in got] == [0, 24, 0, 0, 2] == [len(words(r["text"])) for r in docs.collect()]
    assert [tuple(r) for r in got[1]["runs"]] == [(0, 24, 2)]
    assert [r["text"] for r in drop_repeats(docs).collect()] == [None, "x y\x1cz b", "", " \n", " one  two\n"]
    assert drop_repeats(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        find_runs(docs["text"], min_times=2)
