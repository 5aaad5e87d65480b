"""Byte-pair encoding and decoding with a word-level vocabulary.

A word starts as its bytes, and merge rules join neighbours until none applies;
the rule with the lowest rank goes first, and its leftmost pair before others.
A segment tree over the ranks of all neighbouring pairs has that pair at its
root.  Each merge changes two pairs, updated in logarithmic time, so even a word
of a million letters takes no quadratic time.

Each distinct word is encoded once per worker while it stays in a bounded cache.
"""

from __future__ import annotations

import array
import json
import os
import unicodedata
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsense.llm.tables import documents

VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 150_000
CACHED_LENGTH = 64
NONE = 1 << 30  # the rank of a pair that no rule joins
WIDTH = 32  # nodes below each node of the segment tree


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary: itself
    where it has one in Latin-1, else the next code point from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + n) for n, b in enumerate(others)}


class WordEncoder:
    """Encodes and decodes texts with one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, pre = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        self.ids = dict(model["vocab"])
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.ids |= special
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.special_ids = special
        self.words = regex.compile(pre["pattern"]["Regex"])
        self.end = model["end_of_word_suffix"]
        characters = byte_characters()
        self.first = [self.ids[characters[b]] for b in range(256)]
        self.last = [self.ids[characters[b] + self.end] for b in range(256)]
        self.tokens = [""] * (max(self.ids.values()) + 1)
        for token, n in self.ids.items():
            self.tokens[n] = token
        self.merges, self.ranks, self.merged = {}, {}, []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            pair, new = (self.ids[left], self.ids[right]), self.ids[left + right]
            self.merges[pair], self.ranks[pair] = (rank, new), rank
            self.merged.append(new)
        # Words of late and those before them; the older half goes when the newer is full.
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode_word(self, word: str) -> list[int]:
        data = word.encode("utf-8", "replace")
        symbols = [self.first[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        n, merges = len(symbols), self.merges
        if n <= WIDTH:
            return self._encode_in_one_node(symbols)
        none = len(merges) * n  # above every rank * n + position
        # Leaf i holds the rank of the pair that starts at i, with i as tie-break;
        # each node above holds the least of up to WIDTH nodes below it.
        leaves = [rule[0] * n + i if (rule := merges.get(pair)) else none
                  for i, pair in enumerate(zip(symbols, symbols[1:], strict=False))]
        tree = [leaves]
        while len(tree[-1]) > WIDTH:
            below = tree[-1]
            tree.append([min(below[i:i + WIDTH]) for i in range(0, len(below), WIDTH)])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        while (least := min(tree[-1])) < none:
            at = least % n
            gone = after[at]
            merged = symbols[at] = merges[symbols[at], symbols[gone]][1]
            symbols[gone] = -1
            after[at] = following = after[gone]
            changed = [at]
            if following < n:
                before[following] = at
                rule = merges.get((merged, symbols[following]))
                leaves[at] = rule[0] * n + at if rule else none
                leaves[gone] = none
                changed.append(gone)
            else:
                leaves[at] = none
            if (left := before[at]) >= 0:
                rule = merges.get((symbols[left], merged))
                leaves[left] = rule[0] * n + left if rule else none
                changed.append(left)
            for below, nodes in zip(tree, tree[1:], strict=False):
                changed = {i // WIDTH for i in changed}
                for i in changed:
                    nodes[i] = min(below[i * WIDTH:(i + 1) * WIDTH])
        return [s for s in symbols if s >= 0]

    def _encode_in_one_node(self, symbols: list[int]) -> list[int]:
        """The same for a word whose pairs fit in one node, the root: there, pairs
        that are gone can simply be taken out."""
        ranks, merged = self.ranks, self.merged
        leaves = [ranks.get(pair, NONE) for pair in zip(symbols, symbols[1:])]
        while leaves and (least := min(leaves)) != NONE:
            at = leaves.index(least)
            symbols[at] = new = merged[least]
            del symbols[at + 1], leaves[at]
            if at < len(leaves):
                leaves[at] = ranks.get((new, symbols[at + 1]), NONE)
            if at:
                leaves[at - 1] = ranks.get((symbols[at - 1], new), NONE)
        return symbols

    def _normal(self, text: str) -> str:
        """Composed, lower-case text; each character is lowered by itself, so a
        final sigma has no form of its own."""
        text = unicodedata.normalize("NFC", text)
        return text.replace("Σ", "σ").lower()

    def _encode_plain(self, text: str, out: list[bytes]) -> None:
        cache, older = self.cache, self.older
        for word in self.words.findall(self._normal(text)):
            ids = cache.get(word)
            if ids is None:
                ids = older.get(word) or array.array("i", self.encode_word(word)).tobytes()
                if len(word) <= CACHED_LENGTH:
                    cache[word] = ids
            out.append(ids)
        if len(cache) >= CACHED_WORDS:
            self.cache, self.older = {}, cache

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text.  Special tokens written out in it become their ids."""
        out: list[bytes] = []
        if self.special and "<|" in text:
            for n, part in enumerate(self.special.split(text)):
                if n % 2:
                    out.append(array.array("i", [self.special_ids[part]]).tobytes())
                else:
                    self._encode_plain(part, out)
        else:
            self._encode_plain(text, out)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The tokens' own text, separated by spaces, as the vocabulary names no
        decoder that would join them to words."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)  # once per Python worker


def _id_lists(ids: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))


def encode_text(text: Column, vocabulary: str) -> Column:
    """Token ids of a text (none if it is null).  ``vocabulary`` is the path of the
    vocabulary file, which every executor can read."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(vocabulary)
        return _id_lists([encoder.encode(text.as_py() or "") for text in texts])
    return encode(text)


def round_trip(text: Column, vocabulary: str) -> Column:
    """Struct (ids, text) of a text's token ids and what they decode to.  One
    function does both, since Spark would encode again to decode."""
    @F.arrow_udf("ids array<int>, text string")
    def both(texts: pa.Array) -> pa.Array:
        encoder = _encoder(vocabulary)
        ids = [encoder.encode(text.as_py() or "") for text in texts]
        decoded = pa.array((encoder.decode(x.tolist()) for x in ids), pa.string())
        return pa.StructArray.from_arrays([_id_lists(ids), decoded], ["ids", "text"])
    return both(text)


def decode_tokens(ids: Column, vocabulary: str) -> Column:
    """The text of token ids, special tokens included."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        encoder = _encoder(vocabulary)
        return pa.array([encoder.decode(x.values.tolist() if x.is_valid else []) for x in lists], pa.string())
    return decode(ids)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and token ids of every row; a null text has none."""
    return docs.select(docs[f"`{id_col}`"].alias(id_col), encode_text(docs[f"`{text_col}`"], vocabulary).alias("ids"))


def token_digests(docs: DataFrame, vocabulary: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Token counts of every row, with digests of its ids and of the decoded text,
    to compare tokenizers without keeping their output.  The columns ``keep`` of
    ``docs`` follow unchanged."""
    path = vocabulary or vocabulary_path()
    found = docs.select("doc_id", round_trip(docs["text"], path).alias("found"), *keep)
    return found.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("found.text", 256).alias("decoded_sha256"), *keep)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(documents(spark, root))
