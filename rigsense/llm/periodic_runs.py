"""Stretches of text that repeat themselves, and their removal.

Generated and broken pages often say the same words over and over.  A run is a
longest possible stretch of words with a period: words that far apart are equal.

Runs are found in one pass with a suffix automaton.  Its states, linked to the
states of their longest suffixes, form a tree; each word read has a path there,
from the state of the whole text so far to the root.  Each state remembers where
it last ended.  Parts of a path with the same last end are kept as one segment of
a link-cut tree, and the new word gives all of them its own place.  If a segment
of length L ended d words before, the last L + d words have period d, so segments
that are long enough show the runs that end here.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_TIMES = 3
FOUND = "n_words long, runs array<struct<start:long,length:long,period:long>>, text string"


class EndTree:
    """Suffix links of an automaton as a link-cut tree.

    Each segment of a path is a splay tree ordered by depth.  Its root holds the
    place where all the segment's states last ended.  Node 0 stands for none."""

    def __init__(self) -> None:
        self.left, self.right, self.up, self.ended = [0, 0], [0, 0], [0, 0], [0, -1 << 60]

    def add(self, parent: int) -> None:
        """A new leaf below ``parent``."""
        self.left.append(0)
        self.right.append(0)
        self.up.append(parent)
        self.ended.append(0)

    def insert_above(self, node: int) -> None:
        """A new node between ``node`` and its parent, last ended where ``node`` did."""
        self.splay(node)
        new, above = len(self.up), self.left[node]
        self.add(node)
        self.left[new], self.left[node] = above, new
        if above:
            self.up[above] = new

    def splay(self, x: int) -> None:
        """Make ``x`` the root of its segment."""
        left, right, up = self.left, self.right, self.up
        while True:
            p = up[x]
            if not p:
                return
            x_is_left = left[p] == x
            if not x_is_left and right[p] != x:
                return
            g = up[p]
            p_is_left = g and left[g] == p
            if g and (p_is_left or right[g] == p):
                # Two steps up: first the parent if both lean the same way, else x twice.
                self._rotate(p if p_is_left == x_is_left else x)
                self.ended[x] = self.ended[g]
            else:
                self.ended[x] = self.ended[p]
            self._rotate(x)

    def _rotate(self, x: int) -> None:
        left, right, up = self.left, self.right, self.up
        p = up[x]
        g = up[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner:
            up[inner] = p
        up[p], up[x] = x, g
        if g:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x

    def access(self, node: int, place: int) -> list[tuple[int, int]]:
        """Let ``node`` and all above it end at ``place``.  Returns the deepest node
        and the last end of each segment on the way, before the change."""
        right, up, ended = self.right, self.up, self.ended
        passed = []
        below, at = node, up[node]
        while at:
            self.splay(at)
            passed.append((at, ended[at]))
            deeper = right[at]
            if deeper:
                ended[deeper] = ended[at]
            right[at] = below
            below, at = at, up[at]
        self.splay(node)
        ended[node] = place
        return passed


def stretch_runs(words: list[int], min_words: int, min_times: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of numbered words."""
    steps: list[dict[int, int]] = [{}, {}]
    length, link = [0, 0], [0, 0]
    tree = EndTree()
    last, runs, n = 1, [], len(words)
    for i, word in enumerate(words):
        new = len(length)
        length.append(i + 1)
        steps.append({})
        state = last
        while state and word not in steps[state]:
            steps[state][word] = new
            state = link[state]
        if not state:
            suffix = 1
        else:
            suffix = steps[state][word]
            if length[suffix] != length[state] + 1:
                longer, suffix = suffix, new + 1
        link.append(suffix)
        tree.add(suffix)
        if suffix > new:
            # The state holds longer texts too, which do not end here: divide it.
            length.append(length[state] + 1)
            steps.append(steps[longer].copy())
            link.append(link[longer])
            link[longer] = suffix
            tree.insert_above(longer)
            while state and steps[state].get(word) == longer:
                steps[state][word] = suffix
                state = link[state]
        last = new
        for node, end in tree.access(new, i):
            period = i - end
            same = length[node]
            if same >= (min_times - 1) * period and same + period >= min_words and (
                    i + 1 == n or words[i + 1] != words[i + 1 - period]):
                runs.append((i + 1 - same - period, same + period, period))
    return runs


def possible_stretches(words: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Parts of a text that hold all its runs of at least three periods.

    In such a run, every sequence of a third of ``min_words`` words comes again
    within a third of the run's length.  Most texts have no place like that, and
    their words need no automaton.  Sequences are compared by hashes; equal hashes
    of different sequences only make a part longer."""
    size = -(-min_words // 3)
    count = len(words) - size + 1
    if len(words) < min_words:
        return []
    key = np.zeros(count, np.uint64)
    for i in range(size):
        key = key * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
        key ^= key >> np.uint64(29)
    order = np.argsort(key, kind="stable")
    apart = np.where(key[order[1:]] == key[order[:-1]], np.diff(order), len(words))
    nearest = np.full(count, len(words))
    nearest[order[1:]] = apart
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], apart)
    parts, found = [(0, count)], []
    while parts:
        start, end = parts.pop()
        near = np.flatnonzero(3 * nearest[start:end] <= end - start + size - 1)
        if len(near) == end - start:
            found.append((start, end + size - 1))
            continue
        for part in np.split(near, np.flatnonzero(np.diff(near) > 1) + 1):
            if len(part) + size - 1 >= min_words:
                parts.append((start + int(part[0]), start + int(part[-1]) + 1))
    return found


def text_runs(text: bytes, min_words: int, min_times: int) -> tuple[int, list[tuple[int, int, int]], bytes]:
    """Number of words, runs by start and period, and the text without repeats."""
    words = text.split()  # of bytes: at space and tab to carriage return
    numbers: dict[bytes, int] = {}
    ids = [numbers.setdefault(word, len(numbers)) for word in words] if len(words) >= min_words else []
    runs = []
    for start, end in possible_stretches(np.array(ids, np.uint64), min_words):
        runs += [(start + at, *rest) for at, *rest in stretch_runs(ids[start:end], min_words, min_times)]
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [word for word, kept in zip(words, keep.tolist(), strict=True) if kept]
    return len(ids) or len(words), sorted(runs, key=lambda run: (run[0], run[2])), b" ".join(words)


def find_runs(text: Column, min_words: int = MIN_WORDS, min_times: int = MIN_TIMES) -> Column:
    """Struct (n_words, runs, text) of a text: its number of words, its runs (start,
    length and period, in words from 0) and the words joined by single spaces
    without repeats.

    A run has at least ``min_words`` words and ``min_times`` (three or more) of its
    smallest period, and can not be made longer.  Only the first period of each run
    is kept, unless another run drops it.  A null text has no words."""
    if min_times < 3:
        raise ValueError("min_times must be at least 3")

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        counts, runs, kept, offsets = [], [], [], [0]
        for item in texts.cast(pa.binary()):
            n, found, rest = text_runs(item.as_py() or b"", min_words, min_times)
            counts.append(n)
            runs += found
            offsets.append(len(runs))
            kept.append(rest)
        columns = np.array(runs, np.int64).reshape(-1, 3).T
        fields = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields),
             pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "runs", "text"])
    return find(text)


def drop_repeats(docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS,
                 min_times: int = MIN_TIMES) -> DataFrame:
    """``docs`` with the repeats taken out of ``text_col``.  Texts without a run, and
    null texts, stay as they are."""
    found = find_runs(docs[f"`{text_col}`"], min_words, min_times)
    return docs.withColumn(text_col, F.when(F.size(found["runs"]) > 0, found["text"]).otherwise(docs[f"`{text_col}`"]))
