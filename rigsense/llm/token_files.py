"""Token ids of a corpus in compact files, in the order of the documents.

Ids are stored with a canonical Huffman code: frequent ids take few bits, none more
than a limit, and the code follows from its lengths alone.  The counts behind it are
those of the whole corpus.

The folder ``blocks`` holds Parquet files whose rows are blocks.  A block holds whole
documents as one stream of bits and can be read by itself.  The bit where every 512th
id of a document begins is noted in it; from all these places, ids are looked up in a
table at the same time.  The folder ``code`` holds the length of each id's code.
Beside them, ``uncoded`` keeps the ids as they were before counting.
"""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigsense.llm.bpe import byte_characters
from rigsense.llm.tables import documents
from rigsense.session import join_path, run_folder

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
MAX_BITS = 16
BLOCK_IDS = 1 << 18
FILE_IDS = 1 << 22
STEP = 512  # ids from one noted bit to the next
CACHED_PIECES = 50_000
CACHED_WORDS = 100_000
SLICE_ROWS = 500  # documents whose ids a task holds at once
SLICE_BYTES = 4 << 20  # of text whose distinct words a task encodes together

BLOCK = {"file": pa.int32(), "first": pa.int64(), "doc_ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()),
         "starts": pa.list_(pa.int64()), "bits": pa.binary()}
BLOCK_COLUMNS = "file int, first long, doc_ids array<long>, sizes array<long>, starts array<long>, bits binary"


class CachedTokenizer:
    """A vocabulary of the tokenizers library that encodes the distinct words of many
    texts, and frequent words once.

    Its tokens never reach over a space that a visible character follows, nor from a
    letter to a punctuation mark or digit.  Texts are cut into pieces at these spaces,
    and pieces into words after letters.  What no space comes before in the text begins
    with a line break here; nothing else does."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many tasks as there are cores
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(path)
        self.model = self.library.model
        characters = byte_characters()
        self.characters = "".join(characters[b] for b in range(256))
        size = self.library.get_vocab_size(with_added_tokens=True)
        self.begins_word = np.array([(self.library.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        # Other white space than single spaces between visible characters, or special tokens.
        special = [re.escape(token.content) for token in self.library.get_added_tokens_decoder().values()]
        self.irregular = "|".join([r"^[\pZ\pC]", r" [\pZ\pC]", " $", *special])
        self.forget()

    def forget(self) -> None:
        """Begin with no known words, so that an idle worker holds none."""
        # Those of late and those before them; the older half goes when the newer is full.
        self.pieces: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}
        self.words: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}
        pa.default_memory_pool().release_unused()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Letters after a space are one word to the library, whose model takes them
        directly, as characters that stand for bytes.  It splits all others first."""
        letters = pc.match_substring_regex(pa.array(words, pa.string()), r"^\pL+$").to_numpy(zero_copy_only=False)
        plain = list(compress(words, letters))
        data = "".join(f" {word}\n" for word in plain).encode()
        symbols = charmap_decode(data, "strict", self.characters)[0].split(self.characters[10])
        tokens = chain.from_iterable(map(self.model.tokenize, symbols[:-1]))
        yield from zip(plain, self._split(np.fromiter(map(attrgetter("id"), tokens), "<u4")), strict=True)
        # The library takes much longer for many short texts than for a long one.
        others = list(compress(words, ~letters))
        found = self._split(self._ids("".join(f" a{word}" if word[0] == "\n" else f" {word}" for word in others)))
        for word, ids in zip(others, found, strict=True):
            yield word, ids[8:] if word[0] == "\n" else ids  # without the "a" and the line break

    def _split(self, ids: np.ndarray) -> list[bytes]:
        """The ids of each word: a token that begins with a space begins the next one."""
        data = ids.tobytes()
        return [data[a:b] for a, b in pairwise([*(4 * np.flatnonzero(self.begins_word[ids])).tolist(), len(data)])]

    def _encode_pieces(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        parts = pc.replace_substring_regex(pa.array(pieces, pa.string()), r"(\pL)([!-@\[-`{-~])", "\\1 \n\\2")
        return zip(pieces, _join_parts(parts, self._words), strict=True)

    def _words(self, words: list[str]) -> list[bytes]:
        found, self.words = _recall(words, self.words, CACHED_WORDS, self._encode_words)
        return found

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        found, self.pieces = _recall(pieces, self.pieces, CACHED_PIECES, self._encode_pieces)
        return found

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Token ids of texts, each in four bytes, the lowest first.  Null counts as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        irregular = pc.match_substring_regex(texts, self.irregular)
        found = _join_parts(pc.binary_join_element_wise("\n", pc.if_else(irregular, "", texts), ""), self._pieces)
        for row in np.flatnonzero(irregular).tolist():
            found[row] = self._ids(texts[row].as_py()).tobytes()
        return found

    def encode(self, text: str) -> bytes:
        return self.encode_all(pa.array([text], pa.string()))[0]


def _recall(names: list[str], known: tuple[dict[str, bytes], dict[str, bytes]], limit: int,
            encode: Callable[[list[str]], Iterable[tuple[str, bytes]]]) -> tuple[list[bytes], tuple[dict[str, bytes], dict[str, bytes]]]:
    """Ids of distinct ``names``, encoded unless they are known, and what is known then."""
    late, older = known
    new = [name for name in names if name not in late]
    late.update((name, older[name]) for name in new if name in older)
    if unknown := [name for name in new if name not in older]:
        late.update(encode(unknown))
    return list(map(late.__getitem__, names)), ({}, late) if len(late) > limit else (late, older)


def _join_parts(texts: pa.Array, encode: Callable[[list[str]], list[bytes]]) -> list[bytes]:
    """Ids of texts, joined from those of their parts between spaces; ``encode`` gets
    each distinct part once."""
    lists = pc.split_pattern(texts, " ")
    parts = lists.flatten().dictionary_encode()
    found = encode(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
    ids, sizes = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
    part = parts.indices.to_numpy()
    size = sizes[part]
    ends = np.cumsum(size)
    # Where each id of the result lies in ``ids``.
    at = np.repeat((np.cumsum(sizes) - sizes)[part] - ends + size, size)
    at += np.arange(len(at))
    data = ids[at].tobytes()
    bounds = (4 * np.append(0, ends)[lists.offsets.to_numpy() - lists.offsets[0].as_py()]).tolist()
    return [data[a:b] for a, b in pairwise(bounds)]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> CachedTokenizer:
    return CachedTokenizer(path)  # once per Python worker


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code, 0 for ids that never occur: those of the shortest
    code without a longer one than ``limit``, by merging packages."""
    used = np.flatnonzero(counts)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids do not fit codes of {limit} bits")
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.float64)
    # One list for each bit: single ids, and pairs of neighbours from the list before.
    weights, is_single = single, [np.ones(len(used), bool)]
    for _ in range(limit - 1):
        pairs = weights[:len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([single, pairs])
        order = np.argsort(both, kind="stable")
        weights = both[order]
        is_single.append(order < len(single))
    taken = 2 * len(used) - 2
    for row in reversed(is_single):
        ids = int(row[:taken].sum())
        lengths[used[:ids]] += 1
        taken = 2 * (taken - ids)
    return lengths


class IdCode:
    """The canonical code with given lengths: shorter codes come first, and among
    codes of one length those of lower ids."""

    def __init__(self, lengths: np.ndarray):
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        room = 1 << (MAX_BITS - lengths[order].astype(np.int64))
        starts = np.cumsum(room) - room
        self.lengths = lengths.astype(np.int64)
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = starts >> (MAX_BITS - self.lengths[order])
        # What the next bits of a stream stand for, whatever follows the code in them.
        self.ids, self.bits = np.zeros(1 << MAX_BITS, np.uint32), np.ones(1 << MAX_BITS, np.int64)
        self.ids[:room.sum()] = np.repeat(order, room)
        self.bits[:room.sum()] = np.repeat(self.lengths[order], room)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
        """The bits where every STEP-th id begins, and all bits."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        begins = ends - lengths
        # A code touches at most two words of 32 bits.  No two codes share a bit, so sums are exact.
        word, at = begins >> 5, begins & 31
        placed = self.codes[ids] << (64 - at - lengths).astype(np.uint64)
        count = (int(ends[-1]) >> 5) + 2
        bits = np.bincount(word, placed >> np.uint64(32), count) + np.bincount(word + 1, placed & np.uint64(0xFFFFFFFF), count)
        return begins[::STEP], bits.astype(">u4").tobytes()[:(int(ends[-1]) + 7) // 8]

    def decode(self, starts: np.ndarray, bits: bytes, sizes: np.ndarray) -> list[bytes]:
        """The ids of documents with ``sizes`` ids, read from all noted bits at once."""
        stream = np.frombuffer(bits + bytes(STEP * MAX_BITS // 8 + 3), np.uint8).astype(np.uint32)
        stream = stream[:-2] << 16 | stream[1:-1] << 8 | stream[2:]
        at, out = starts.astype(np.int64), np.empty((STEP, len(starts)), "<u4")
        for row in out:
            code = stream[at >> 3] >> (8 - (at & 7)) & 0xFFFF
            row[:] = self.ids[code]
            at += self.bits[code]
        data = out.T.tobytes()  # no memoryview: Arrow never frees those it has read
        # Each document begins at a noted bit.
        steps = -(-sizes // STEP)
        begins = 4 * STEP * (np.cumsum(steps) - steps)
        return [data[a:b] for a, b in zip(begins.tolist(), (begins + 4 * sizes).tolist(), strict=True)]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, text) in parts with about SLICE_BYTES of text, or one longer text."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // SLICE_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, stop in pairwise(bounds):
            yield batch.slice(start, stop - start)


def encode_texts(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """(id, ids) of rows (id, text): the ids of the text and ``end_id``, as bytes."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        for batch in _text_slices(batches):
            ids = [text + end for text in tokenizer.encode_all(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], ["id", "ids"])
        tokenizer.forget()
    return docs.mapInArrow(encode, "id long, ids binary")


def count_ids(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in column ids of ``tokens``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_py(), "<u4"), minlength=len(total))
                found[:len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["id", "n"])

    # One row for each id of the vocabulary, however large the corpus is.
    found = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return np.bincount(found["id"], found["n"]).astype(np.int64)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID) -> None:
    """Write the token ids of all documents to a new ``folder``, in ascending order
    of their whole-number ids; each document ends with ``end_id``.

    Documents without an id come first.  A null text counts as empty.  Other columns
    are ignored.  ``vocabulary`` is a file that every executor can read, by default
    in the folder named by TOKENIZER_DIR."""
    spark = docs.sparkSession
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    raw = join_path(folder, "uncoded")
    rows = docs.select(docs[f"`{id_col}`"].cast("long").alias("id"), docs[f"`{text_col}`"].alias("text"))
    encode_texts(rows, path, end_id).write.option("compression", "zstd").parquet(raw)
    tokens = spark.read.schema("id long, ids binary").parquet(raw)
    counts = count_ids(tokens)
    lengths = code_lengths(counts)
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").write.parquet(join_path(folder, "code"))

    # Files are ranges of ids with about equally many documents.
    files = max(1, -(-int(counts.sum()) // FILE_IDS))
    shares = [n / files for n in range(1, files)]
    bounds = np.array(tokens.agg(F.percentile_approx("id", shares, 100 * files)).first()[0] or [] if shares else [], np.int64)

    def code_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = IdCode(lengths)
        for batch in _slices(batches):
            file = np.searchsorted(bounds, batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()).astype(np.int32)
            ids = [np.frombuffer(x.as_py(), "<u4") for x in batch.column(1)]
            starts, bits = zip(*map(code.encode, ids), strict=True)
            yield pa.record_batch([pa.array(file), batch.column(0), pa.array([len(x) for x in ids], pa.int64()),
                                   pa.array(starts, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                                  ["file", "id", "size", "starts", "bits"])

    def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held, rows = 0, 0, []

        def block() -> pa.RecordBatch:
            begins = np.cumsum([0] + [8 * len(row["bits"]) for row in rows])
            starts = np.concatenate([np.array(row["starts"]) + at for row, at in zip(rows, begins, strict=False)])
            values = [rows[0]["file"], first, [row["id"] for row in rows], [row["size"] for row in rows], starts,
                      b"".join(row["bits"] for row in rows)]
            return pa.record_batch([pa.array([v], t) for v, t in zip(values, BLOCK.values(), strict=True)], list(BLOCK))

        for batch in _slices(batches):
            for row in batch.to_pylist():
                if held and held + row["size"] > BLOCK_IDS:
                    yield block()
                    first, held, rows = first + held, 0, []
                rows.append(row)
                held += row["size"]
        if held:
            yield block()

    coded = tokens.mapInArrow(code_documents, "file int, id long, size long, starts array<long>, bits binary")
    (coded.repartitionById(files, F.col("file")).sortWithinPartitions("id", "bits").mapInArrow(join_blocks, BLOCK_COLUMNS)
     .write.parquet(join_path(folder, "blocks")))


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """What :func:`write_token_files` wrote, one row per document: ``id_col``, start
    (ids of all documents before it) and ids, each in four bytes, the lowest first."""
    lengths = np.frombuffer(spark.read.parquet(join_path(folder, "code")).first()["lengths"], np.uint8)
    table = spark.read.schema(BLOCK_COLUMNS).parquet(join_path(folder, "blocks"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = IdCode(lengths)
        for batch in batches:
            for row in (row for n in range(batch.num_rows) for row in batch.slice(n, 1).to_pylist()):
                sizes = np.array(row["sizes"])
                texts = code.decode(np.array(row["starts"]), row["bits"], sizes)
                yield pa.record_batch([pa.array(np.full(len(sizes), row["file"], np.int32)), pa.array(row["doc_ids"], pa.int64()),
                                       pa.array(row["first"] + np.cumsum(sizes) - sizes), pa.array(texts, pa.binary())],
                                      ["file", "id", "place", "ids"])

    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = table.groupBy("file").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n")) \
        .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    found = table.mapInArrow(documents, "file int, id long, place long, ids binary")
    # One row for each file.
    return found.join(F.broadcast(files), "file").select(
        F.col("id").alias(id_col), (F.col("before") + F.col("place")).alias("start"), "ids")


def token_file_digests(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the token files of the ``documents`` table, to a new folder unless one is
    given, and describe each document as they have it: doc_id, start, n_tokens and
    the CRC of its ids."""
    folder = folder or run_folder(spark, "token-files")
    write_token_files(documents(spark, root), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
