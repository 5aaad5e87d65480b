import heapq
import os
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rigsense.llm import token_files
from rigsense.llm.tables import documents
from rigsense.llm.token_files import (MAX_BITS, STEP, VOCABULARY, CachedTokenizer, IdCode, code_lengths, read_token_files,
                                      write_token_files)

PIECES = ["a", "b.", " ", "  ", "\n", "\t", "é", " ", "\x1c", "\x85", "'s", "1", "²", "漢", "🙂", ".", "<|endoftext|>", "<|", "I'll",
          " the", "　", "Word,", "​", " $."]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def shortest_total(counts):
    """Bits of a Huffman code without a limit."""
    heap, total = [int(n) for n in counts if n], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        total += both
        heapq.heappush(heap, both)
    return total


def test_ids_equal_the_library(path, monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_PIECES", 50)
    monkeypatch.setattr(token_files, "CACHED_WORDS", 50)
    library, own, rng = Tokenizer.from_file(path), CachedTokenizer(path), random.Random(4)
    for _ in range(5000):
        text = "".join(rng.choices(PIECES, k=rng.randrange(16)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_texts_encoded_together_equal_the_library(path, monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_PIECES", 50)
    monkeypatch.setattr(token_files, "CACHED_WORDS", 50)
    library, own, rng = Tokenizer.from_file(path), CachedTokenizer(path), random.Random(5)
    pieces = [*PIECES, "É", "-", "_", "a\n", "\n\n"]
    for _ in range(50):
        texts = [None, *("".join(rng.choices(pieces, k=rng.randrange(16))) for _ in range(100)), None]
        expected = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
        found = own.encode_all(pa.array(["left out", *texts]).slice(1))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected


def test_workers_free_the_ids_they_have_read():
    code = IdCode(np.array([1, 1], np.uint8))
    starts, bits = code.encode(np.array([0, 1, 1]))
    before = sys.getallocatedblocks()
    for _ in range(500):
        pa.array(code.decode(starts, bits, np.array([3])), pa.binary())
    assert sys.getallocatedblocks() - before < 500


def test_codes_are_shortest_and_limited():
    rng = np.random.default_rng(6)
    for _ in range(100):
        counts = rng.integers(1, 40, rng.integers(3, 60))
        lengths = code_lengths(counts)
        assert (lengths * counts).sum() == shortest_total(counts)
        assert sum(2.0 ** -int(n) for n in lengths if n) == 1
    assert code_lengths(2 ** np.arange(25)).max() == MAX_BITS
    assert code_lengths(np.array([0, 7, 0])).tolist() == [0, 1, 0]
    with pytest.raises(ValueError):
        code_lengths(np.ones(9), limit=3)


def test_code_round_trip():
    rng = np.random.default_rng(7)
    counts = 2 ** rng.integers(0, 30, 500)
    code = IdCode(code_lengths(counts))
    texts = [rng.integers(0, 500, n).astype("<u4") for n in (1, STEP - 1, STEP, STEP + 1, 5000)]
    starts, bits = [], b""
    for text in texts:
        begins, more = code.encode(text)
        starts += (begins + 8 * len(bits)).tolist()
        bits += more
    found = code.decode(np.array(starts), bits, np.array([len(text) for text in texts]))
    assert [bytes(x) for x in found] == [text.tobytes() for text in texts]


def check(spark, docs, folder, path):
    write_token_files(docs, folder)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"]))
    assert [r["doc_id"] for r in got] == [r["doc_id"] for r in rows]
    library, start = Tokenizer.from_file(path), 0
    texts = sorted((r["doc_id"] or 0, library.encode(r["text"] or "", add_special_tokens=False).ids + [2]) for r in rows)
    assert sorted((r["doc_id"] or 0, np.frombuffer(r["ids"], "<u4").tolist()) for r in got) == texts
    for row in got:
        assert row["start"] == start
        start += len(row["ids"]) // 4


def test_documents_in_many_blocks_and_files(spark, small_root, tmp_path, path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 3000)
    monkeypatch.setattr(token_files, "FILE_IDS", 20_000)
    check(spark, documents(spark, small_root), str(tmp_path / "files"), path)
    order = [r["f"] for r in spark.read.parquet(str(tmp_path / "files" / "blocks")).selectExpr(
        "_metadata.file_name f", "doc_ids[0] d").distinct().orderBy("d").collect()]
    assert len(set(order)) > 5 and order == sorted(order)


def test_odd_rows(spark, tmp_path, path):
    docs = spark.createDataFrame([(5, None, 1), (None, "a b", 2), (-1, "", 3), (5, "c", 4), (None, "a b", 2)],
                                 "doc_id long, text string, ids int")
    check(spark, docs, str(tmp_path / "odd"), path)
    check(spark, docs.limit(0), str(tmp_path / "empty"), path)
