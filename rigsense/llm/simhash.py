"""Near-duplicates by SimHash, compared exactly in tiles.

A text's fingerprint has 64 bits: each is the majority of that bit over the
hashes of all runs of three words.  Texts whose fingerprints differ in few
bits are linked, and linked texts form groups.

Comparing all pairs of fingerprints would grow with the square of the corpus.
Two fingerprints that differ in at most r bits agree in at least one of r + 1
bands, so each fingerprint is compared only within the tile of each of its
bands, where all pairs are compared exactly: numpy takes the exclusive or of
two blocks and counts its bits.  Within a tile, rows are sorted by their number
of set bits, and blocks whose numbers differ by more than r are skipped, as no
pair of them can be close enough.

A tile reports a spanning forest of its links instead of all pairs, so a large
group of near copies gives one row per fingerprint.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsense.llm.components import connected_components
from rigsense.llm.tables import documents, field, packed, stored

SHINGLE = 3
RADIUS = 2
TILE_ROWS = 4096
BLOCK = 512
SEED = 42


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        runs = [b" ".join(words)]
    else:
        runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column, shingle: int = SHINGLE) -> Column:
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")
    return compute(text)


def tile_forest(prints: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that connect exactly the fingerprints of one tile that chains
    of close pairs connect."""
    ones = np.bitwise_count(prints)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order].astype(int)
    root = np.arange(len(prints))

    def join(left: np.ndarray, right: np.ndarray) -> None:
        """Unite the groups that the pairs (left, right) connect."""
        pairs = np.unique(np.stack([left, right], 1), axis=0)
        up: dict[int, int] = {}

        def top(x: int) -> int:
            while x in up:
                x = up[x]
            return x

        for a, b in pairs.tolist():
            a, b = sorted((top(a), top(b)))
            if a != b:
                up[b] = a
        if up:
            old = np.array(list(up))
            new = np.array([top(x) for x in up])
            moved = np.arange(len(root))
            moved[old] = new
            root[:] = moved[root]

    for i in range(0, len(prints), BLOCK):
        rows = slice(i, i + BLOCK)
        for j in range(i, len(prints), BLOCK):
            if ones[j] - ones[min(i + BLOCK, len(ones)) - 1] > radius:
                break
            cols = slice(j, j + BLOCK)
            near = np.bitwise_count(prints[rows, None] ^ prints[None, cols]) <= radius
            if i == j:
                np.fill_diagonal(near, False)
            some = np.flatnonzero(near.any(axis=1))
            if not len(some):
                continue
            # One link per row first: then few pairs of different groups remain.
            join(root[i + some], root[j + near[some].argmax(axis=1)])
            a, b = np.nonzero(near[some])
            a, b = root[i + some[a]], root[j + b]
            if (apart := a != b).any():
                join(a[apart], b[apart])
    linked = root != np.arange(len(root))
    return prints[linked], prints[root[linked]]


def near_links(prints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) between distinct fingerprints, column ``print``, that connect
    whatever chains of pairs within ``radius`` bits connect.

    Tiles hold about ``tile_rows`` rows however large the table is.  If many
    fingerprints agree in a band, their tile is dealt into parts, and each pair
    of parts is compared by its own task."""
    n = prints.count()
    tiles = max(1, -(-n // tile_rows))
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    bands = F.array(*[
        F.struct(F.lit(i).alias("band"),
                 F.pmod(F.xxhash64(F.shiftrightunsigned("print", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1))),
                        F.lit(tiles)).alias("tile"))
        for i, (lo, hi) in enumerate(zip(edges, edges[1:], strict=False))])
    rows = prints.select("print", F.explode(bands).alias("t")).select("print", "t.band", "t.tile")
    large = (rows.groupBy("band", "tile").agg(F.count("*").alias("n")).where(F.col("n") > 4 * tile_rows)
             .select("band", "tile", F.ceil(F.col("n") / (2 * tile_rows)).cast("int").alias("parts")))
    rows = rows.join(large, ["band", "tile"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("print", F.lit(1)), F.col("parts"))
    rows = rows.select("print", "band", "tile", own.alias("own"),
                       F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    rows = rows.select("print", "band", "tile", F.least("own", "other").alias("low"),
                       F.greatest("own", "other").alias("high"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        a, b = tile_forest(tile["print"].to_numpy().view(np.uint64), radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return rows.groupBy("band", "tile", "low", "high").applyInPandas(compare, "a long, b long")


def _with_first(rows: DataFrame, order: str, radius: int) -> DataFrame:
    """``rows`` with column ``first``: the least value of ``order`` among all rows
    that links between their fingerprints, column ``print``, reach."""
    prints = rows.groupBy("print").agg(F.min(order).alias("first"))
    groups = connected_components(near_links(prints.select("print"), radius))
    placed = prints.join(groups, prints["print"] == groups["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    least = placed.groupBy("component").agg(F.min("first").alias("first"))
    return rows.join(placed.select("print", "component").join(least, "component").select("print", "first"), "print")


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``id_col``, fingerprint (16 hexadecimal digits) and component_id of every
    row: the smallest id among all texts that chains of links reach.

    A null text counts as empty.  All texts without words share a fingerprint
    and so a group.  Other input columns are ignored."""
    rows = stored(docs.select(docs[f"`{id_col}`"].alias("id"),
                              fingerprint_of(docs[f"`{text_col}`"], shingle).alias("print")), "fingerprints")
    return _with_first(rows, "id", radius).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first").alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each group of near copies, that with the smallest
    id; all columns unchanged.

    A row without an id stays only if its whole group has none.  Rows are told apart
    by id and text, so texts that share an id are judged each by itself, and of rows
    equal in both one stays."""
    def key(of_id: Column, text: Column) -> list[Column]:
        return [F.xxhash64(of_id).alias("id_hash"), F.xxhash64(text).alias("text_hash")]

    ids, text = docs[f"`{id_col}`"], docs[f"`{text_col}`"]
    order = F.struct(ids.isNull().alias("no_id"), ids.alias("id"), *key(ids, text))
    rows = stored(docs.select(order.alias("order"), fingerprint_of(text, shingle).alias("print")), "fingerprints")
    found = stored(_with_first(rows, "order", radius).groupBy("order.id_hash", "order.text_hash").agg(
        F.bool_or(F.col("order") == F.col("first")).alias("stays"), F.count("*").alias("n")), "near-copies")
    keys = ["id_hash", "text_hash"]
    packed_rows = packed(docs).select("row", *key(field(id_col), field(text_col)))
    kept = packed_rows.join(found.where("not stays").select(*keys), keys, "left_anti")
    repeated = found.where("stays and n > 1").select(*keys)
    if not repeated.isEmpty():
        again = kept.join(repeated, keys, "left_semi").groupBy(*keys).agg(F.first("row").alias("row"))
        kept = kept.join(repeated, keys, "left_anti").unionByName(again)
    return kept.select("row.*")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly equal documents."""
    return group_near_copies(documents(spark, root))
