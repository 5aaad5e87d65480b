import random

import pytest
from tokenizers import Tokenizer

from rigsense.llm.bpe import WordEncoder, decode_tokens, encode_documents, token_digests, vocabulary_path
from rigsense.llm.tables import documents
from tests.llm import brute

TEXTS = ["", "Hello, World's  best!", "it's we'll I'd THEY'RE", "ΟΔΟΣ Σ ς", "İstanbul ﬁ Å é", "漢字 テスト 🙂🙂", "a<|endoftext|>b <|startoftext|>",
         "<|other|> <|", "123 4５6 ½", "  x\x85y\x0bz", "ab" * 3000, "x" * 40_000, "don''t ''s 's", "​zero‍width", "ß ẞ ŉ ǰ"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(vocabulary_path())


def test_ids_and_text_equal_the_library(library, encoder):
    rng = random.Random(3)
    letters = "aeinrsthou éüñ'.!0\nAΣ"
    for text in TEXTS + ["".join(rng.choices(letters, k=rng.randrange(1, 80))) for _ in range(2000)]:
        want = library.encode(text, add_special_tokens=False).ids
        got = encoder.encode(text).tolist()
        assert got == want, text[:80]
        assert encoder.decode(got) == library.decode(want, skip_special_tokens=False)


def test_documents_equal_the_library(spark, small_root, library):
    docs = documents(spark, small_root)
    got = {r["doc_id"]: r for r in token_digests(docs).collect()}
    for row in docs.collect():
        ids = library.encode(row["text"], add_special_tokens=False).ids
        found = got[row["doc_id"]]
        assert found["n_tokens"] == len(ids)
        assert found["ids_sha256"] == brute.sha(" ".join(map(str, ids)))
        assert found["decoded_sha256"] == brute.sha(library.decode(ids, skip_special_tokens=False))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "a b", 6), (2, "a b", 7), (2, "a b", 7)], "doc_id long, text string, ids int")
    got = encode_documents(docs, vocabulary_path())
    assert got.count() == 4 and got.where("size(ids) = 2").count() == 3
    back = got.select(decode_tokens(got["ids"], vocabulary_path()).alias("t")).distinct().collect()
    assert {r["t"] for r in back} == {"", "a</w> b</w>"}
    assert token_digests(docs.limit(0)).count() == 0
    assert token_digests(docs).where("doc_id = 1").first()["ids_sha256"] == brute.sha("")
