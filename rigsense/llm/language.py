"""Language identification by cross-parsing.

A text is cut into the fewest phrases that each occur in a sample of a
language: the longest match from the start is the first phrase, the longest
match from there the next, and so on.  The closer the text is to the language,
the longer and fewer its phrases.  The language that needs fewest wins, after
weighting by the logarithm of its sample's length, which makes the count an
estimate of the cross entropy.

A suffix automaton of the sample answers each match in one step per character.
All texts of a batch, cut into segments of equal length, step through the
automata of all languages together, as numpy arrays.
"""

from __future__ import annotations

import sys
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsense.llm.tables import documents

SAMPLE_ROWS = 200
SAMPLE_CHARS = 40_000
UNKNOWN = "und"
SYMBOLS = 64  # width of the table of transitions; those by rarer letters are kept in a sorted list
SEGMENT = 256
PIECE = 1_000_000  # characters looked at together


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, its lower-case form if it is a letter, else a space."""
    table = np.full(sys.maxunicode + 1, 32, np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def _plain(text: str) -> np.ndarray:
    """Code points of the lower-case letters of a text, with one space between words."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    keep = codes != 32
    keep[1:] |= codes[:-1] != 32
    return codes[keep]


def automaton_edges(codes: list[int]) -> list[dict[int, int]]:
    """For each state of the smallest automaton that accepts every substring of
    ``codes``, the next state by code.  State 0 is the start."""
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in edges[at]:
            edges[at][code] = new
            at = link[at]
        if at >= 0:
            target = edges[at][code]
            if length[at] + 1 == length[target]:
                link[new] = target
            else:
                clone = len(edges)
                edges.append(dict(edges[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = clone
                while at >= 0 and edges[at].get(code) == target:
                    edges[at][code] = clone
                    at = link[at]
        last = new
    return edges


def _table(edges: list[dict[int, int]], symbols: int) -> np.ndarray:
    table = np.full((len(edges), symbols), -1, np.int32)
    for state, out in enumerate(edges):
        for code, target in out.items():
            if code < symbols:
                table[state, code] = target
    return table


def suffix_automaton(codes: list[int], symbols: int) -> np.ndarray:
    """The automaton's transitions as a table (state, symbol); -1 where there is none."""
    return _table(automaton_edges(codes), symbols)


class CrossParser:
    """Counts the phrases of texts against samples of several languages."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [name for name, _ in samples]
        plain = [_plain(text) for _, text in samples]
        ranked = Counter(np.concatenate(plain).tolist()).most_common()
        common, rare = ranked[:SYMBOLS - 2], ranked[SYMBOLS - 2:]
        # Symbol 0 fills segments up, 1 is any letter that no sample has.
        self.symbol = np.ones(sys.maxunicode + 1, np.int32)
        for n, (code, _) in enumerate(sorted(common) + rare):
            self.symbol[code] = n + 2
        self.width = len(ranked) + 2
        tables, self.start, self.dead, offset = [], [], [], 0
        keys, targets = [-1], [0]
        for codes in plain:
            edges = automaton_edges(self.symbol[codes].tolist())
            for state, out in enumerate(edges):
                for code, target in out.items():
                    if code >= SYMBOLS:
                        keys.append((state + offset) * self.width + code)
                        targets.append((target + offset) * SYMBOLS)
            table = _table(edges, SYMBOLS)
            # A last state without transitions follows a symbol the sample lacks,
            # which is a phrase of its own.
            table = np.vstack([table, np.full((1, SYMBOLS), -1, np.int32)])
            table[:, 1] = -1
            first = np.where(table[0] >= 0, table[0], len(table) - 1)
            # Where no phrase goes on, a new one starts with this symbol; the
            # complement of a state marks that.
            whole = np.where(table >= 0, (table + offset) * SYMBOLS, ~((first + offset) * SYMBOLS))
            whole[0] = (first + offset) * SYMBOLS  # nothing to end yet
            whole[:, 0] = (np.arange(len(table)) + offset) * SYMBOLS
            tables.append(whole.astype(np.int32))
            self.start.append(offset * SYMBOLS)
            offset += len(table)
            self.dead.append((offset - 1) * SYMBOLS)
        order = np.argsort(np.array(keys, np.int64))
        self.keys, self.targets = np.array(keys, np.int64)[order], np.array(targets, np.int32)[order]
        self.table = np.concatenate(tables).reshape(-1)
        self.bits = np.array([np.log2(len(codes) + 2) for codes in plain])

    def _by_rare_letter(self, state: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The entries that a full table would have for symbols outside it."""
        def look_up(origin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            key = origin.astype(np.int64) // SYMBOLS * self.width + symbols
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            return self.keys[at] == key, self.targets[at]

        start = np.array(self.start, np.int32)[:, None]
        goes_on, following = look_up(state)
        starts, first = look_up(np.broadcast_to(start, state.shape))
        first = np.where(starts, first, np.array(self.dead, np.int32)[:, None])
        return np.where(goes_on, following, np.where(state == start, first, ~first))

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases per text and language, and letters and spaces per text."""
        counts = np.zeros((len(texts), len(self.languages)))
        sizes = np.zeros(len(texts), np.int64)
        rows: list[tuple[int, np.ndarray]] = []
        held = 0
        for n, text in enumerate(texts):
            for at in range(0, len(text), PIECE):
                codes = _plain(text[at:at + PIECE])
                sizes[n] += len(codes)
                if (codes != 32).any():
                    rows.append((n, self.symbol[codes]))
                    held += len(codes)
                if held >= PIECE:
                    self._count(rows, counts)
                    rows, held = [], 0
        if rows:
            self._count(rows, counts)
        return counts, sizes

    def _count(self, rows: list[tuple[int, np.ndarray]], counts: np.ndarray) -> None:
        segments = [-(-len(codes) // SEGMENT) for _, codes in rows]
        owner = np.repeat([n for n, _ in rows], segments)
        lanes = np.zeros((len(owner), SEGMENT), np.int32)
        flat, at = lanes.reshape(-1), 0
        for (_, codes), n in zip(rows, segments, strict=True):
            flat[at:at + len(codes)] = codes
            at += n * SEGMENT
        steps = np.ascontiguousarray(lanes.T)
        state = np.repeat(np.array(self.start, np.int32)[:, None], len(owner), axis=1)
        total = np.ones(state.shape, np.int32)
        for symbols in steps:
            rare = np.flatnonzero(symbols >= SYMBOLS)
            if len(rare):
                found = self._by_rare_letter(state[:, rare], symbols[rare])
                state = self.table.take(state + np.where(symbols < SYMBOLS, symbols, 1))
                state[:, rare] = found
            else:
                state = self.table.take(state + symbols)
            ended = state >> 31
            total -= ended
            state ^= ended
        for k in range(len(self.languages)):
            counts[:, k] += np.bincount(owner, total[k], len(counts))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        counts, sizes = self.phrases([text or "" for text in texts])
        cost = counts * self.bits / np.maximum(sizes, 1)[:, None]
        known = counts.sum(axis=1) > 0
        inverse = 1 / np.where(known[:, None], cost, 1)
        best = inverse.argmax(axis=1)
        score = np.where(known, inverse.max(axis=1) / inverse.sum(axis=1), 0.0)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], score


@lru_cache(maxsize=1)
def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(samples)  # once per Python worker


def language_samples(labelled: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS,
                     id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang") -> tuple[tuple[str, str], ...]:
    """A sample of each language's text: (language, text) pairs by name.

    At most ``rows`` labelled texts per language are read, those with the
    smallest hashed ids.  Each adds at most twice an equal share of ``chars``
    characters, as some are shorter; what goes beyond ``chars`` in all is left out."""
    table = labelled.select(labelled[f"`{id_col}`"].alias("id"), labelled[f"`{text_col}`"].alias("text"),
                            labelled[f"`{lang_col}`"].alias("lang")).where("lang is not null and text is not null")
    sizes = table.groupBy("lang").agg(F.count("*").alias("n"))
    # The hash thins out each language to a few times the sample before rows are ranked.
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    near = table.join(F.broadcast(sizes), "lang").where(place * F.col("n") <= 4 * rows)
    text = F.substring("text", 1, 2 * max(1, chars // rows))
    picked = near.select("lang", F.struct(F.xxhash64("id").alias("h"), "id", text.alias("text")).alias("one"))
    found = (picked.groupBy("lang").agg(F.slice(F.array_sort(F.collect_list("one")), 1, rows).alias("some"))
             .select("lang", F.array_join("some.text", " ").alias("text")).orderBy("lang").collect())
    return tuple((row["lang"], row["text"][:chars]) for row in found)


def language_of(text: Column, samples: tuple[tuple[str, str], ...]) -> Column:
    """Struct (lang, score) of a text: the closest language of ``samples`` and how
    far it leads, from 0 to 1.  ``und`` with score 0 if the text is null or has
    no letter, or if there are no samples."""
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if not samples:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
        lang, score = _parser(samples).predict(texts.tolist())
        return pd.DataFrame({"lang": lang, "score": score})
    return predict(text)


def held_out(id_column: Column) -> Column:
    """A fifth of all ids, kept apart to measure accuracy."""
    return F.crc32(id_column.cast("string")) % 5 == 0


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """Language of every row: ``id_col``, held_out, lang_pred, score.  Learned from
    the labelled rows that are not held out; other columns are ignored."""
    ids = docs[f"`{id_col}`"]
    apart = F.coalesce(held_out(ids), F.lit(False))
    samples = language_samples(docs.where(~apart), id_col=id_col, text_col=text_col, lang_col=lang_col)
    found = docs.select(ids.alias("id"), apart.alias("held_out"),
                        language_of(docs[f"`{text_col}`"], samples).alias("found"))
    return found.select(F.col("id").alias(id_col), "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(documents(spark, root))
