"""Interleaving sources so that every stretch of the mix has the target weights.

Each source's rows are cut into blocks of equal size, and each block gets a
window of time slots, as in Pfair scheduling: of the ``share`` blocks that a source
has in a period, block k may run from slot floor(k * period / share) and must run
before slot ceil((k + 1) * period / share).  Each slot goes to the released block of
the earliest deadline.

How many blocks a source has in a period follows from the exact weights and all
periods before, so rounding never adds up: at any time a source is less than a
block off its exact share, after however many rows.  Each period can be worked out
by itself, and each row finds its slot from its own number.  The work on the driver
does not grow with the corpus.

Sources too small for whole blocks in each period share the slots of a pool.  Their
weights, release times and deadlines are columns of Spark tables, however many there
are.
"""

from __future__ import annotations

import heapq
from fractions import Fraction
from functools import lru_cache
from itertools import accumulate
from math import lcm

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigsense.llm.tables import documents, field, packed, stored

PERIOD = 1000
MIN_SHARE = 4  # blocks in a period; sources with fewer are scheduled row by row in the pool
BLOCK_ROWS = 32
CHUNK_ROWS = 5000
TEMPERATURE = 0.5
OTHER = "(other)"


@lru_cache(maxsize=16)  # rows come nearly in order, so few periods are in use at a time
def period_slots(shares: tuple[int, ...]) -> tuple[list[int], ...]:
    """The slots of each source's blocks in a period of ``sum(shares)`` slots,
    earliest deadline first."""
    period = sum(shares)
    releases: list[list[tuple[int, int]]] = [[] for _ in range(period)]
    for source, share in enumerate(shares):
        for k in range(share):
            releases[k * period // share].append((-(-(k + 1) * period // share), source))
    ready: list[tuple[int, int]] = []
    slots: tuple[list[int], ...] = tuple([] for _ in shares)
    for slot, released in enumerate(releases):
        for block in released:
            heapq.heappush(ready, block)
        slots[heapq.heappop(ready)[1]].append(slot)
    return slots


class Schedule:
    """Which slot each block of each source has, for exact positive ``weights``.

    The first source may have any weight, all others at least one slot in a period.

    After t slots, the first j sources together have had floor(t * their weight)
    blocks wherever a period ends.  So each source is less than one block off there,
    and less than two in between."""

    def __init__(self, weights: dict[str, float], period: int = PERIOD):
        exact = [Fraction(weight) for weight in weights.values()]
        unit = lcm(*(weight.denominator for weight in exact))
        self.ends = [0, *accumulate(int(weight * unit) for weight in exact)]
        self.index = {name: i for i, name in enumerate(weights)}
        self.period = period

    def _before(self, source: int, period: int) -> int:
        """Blocks of a source in all periods before one."""
        slots, total = period * self.period, self.ends[-1]
        return slots * self.ends[source + 1] // total - slots * self.ends[source] // total

    def slot(self, name: str, block: int) -> int:
        source = self.index[name]
        period = block * self.ends[-1] // ((self.ends[source + 1] - self.ends[source]) * self.period)
        while self._before(source, period) > block:
            period -= 1
        while self._before(source, period + 1) <= block:
            period += 1
        shares = tuple(self._before(i, period + 1) - self._before(i, period) for i in range(len(self.index)))
        return period * self.period + period_slots(shares)[source][block - self._before(source, period)]


def _numbered(rows: DataFrame, key: str, chunk: Column, order: list[Column | str], name: str) -> DataFrame:
    """``rows`` with their number, from 0, among the rows of equal ``key`` as column
    ``name``, by ``chunk`` and then ``order``.  Chunks are of bounded size, so no
    task holds all rows of a key."""
    rows = rows.withColumn("chunk", chunk)
    before = Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(key, "chunk").agg(F.count("*").alias("rows"))
               .select(key, "chunk", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")))
    inside = F.row_number().over(Window.partitionBy(key, "chunk").orderBy(*order))
    return (rows.withColumn("inside", inside).join(offsets, [key, "chunk"])
            .withColumn(name, F.col("offset") + F.col("inside") - 1).drop("chunk", "inside", "offset"))


def _phase(source: str) -> Column:
    """Where between release and deadline a source's rows are due, from 0 to 1.
    It differs by source, so that sources of equal weight do not come in bursts."""
    return F.pmod(F.xxhash64(source), F.lit(1 << 20)) / F.lit(float(1 << 20))


def _weighted(sources: DataFrame, weights: dict[str, float] | None, period: int) -> DataFrame:
    """``sources`` (source, n) with column weight."""
    root = F.pow("n", F.lit(TEMPERATURE))
    if weights is None:
        return sources.withColumn("weight", root)
    if not all(weight > 0 for weight in weights.values()):
        raise ValueError("weights must be positive")
    given = sources.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, given double")
    named = sum(weights.values())
    left = max(1 - named, named / period)
    # One row for each weight that the caller gave.
    sources = stored(sources.join(F.broadcast(given), "source", "left"), "source-sizes")
    roots = sources.where("given is null").agg(F.sum(root)).first()[0] or 1.0
    return sources.select("source", "n", F.coalesce("given", root * F.lit(left / roots)).alias("weight"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, source_col: str = "source",
                id_col: str = "doc_id", block_rows: int = BLOCK_ROWS, period: int = PERIOD) -> DataFrame:
    """All rows of ``docs`` as struct ``row``, each with its place in the mix:
    mix_source, slot, place (its number in the source) and balanced.

    Sorted by (slot, place), every stretch of the mix follows the weights, and no
    source is ever ``block_rows`` rows, of at least 2, off its share of the slots.  Each row
    appears once; when a source runs out, its slots stay empty and the other
    sources keep their proportions.  ``balanced`` tells whether the row lies
    before the first such slot.

    ``weights`` maps sources to positive shares; sources it does not name share what
    is left of 1, or one slot in a period if that is more, by the square root of
    their sizes.  Names without rows are ignored.  Without ``weights``, all shares
    follow the square root of the sources' sizes, which gives small sources more
    room than they would have by size.  Rows without a source are a source of their
    own.  A source's rows come in the order of their hashed ids.

    Sources with less than MIN_SHARE slots in a period take turns in the slots of
    mix_source ``(other)``, row by row and each by its own weight.  They count as
    running out when the first of them does."""
    key = F.coalesce(field(source_col).cast("string"), F.lit("(none)"))
    rows = packed(docs).select("row", key.alias("source"), F.xxhash64(field(id_col)).alias("h"))
    sizes = rows.groupBy("source").agg(F.count("*").alias("n"))
    sources = stored(_weighted(sizes, weights, period), "source-weights")
    total = sources.agg(F.sum("weight")).first()[0] or 0
    # At most period / MIN_SHARE sources are this large.
    large = (F.col("weight") * period >= MIN_SHARE * total) & (F.col("source") != OTHER)
    named = sources.where(large).orderBy("source").collect()
    own = F.col("source").isin([r["source"] for r in named])
    small = sources.where(~own)
    pool = small.agg(F.sum("weight").alias("weight"), F.min(F.col("n") / F.col("weight")).alias("end")).first()

    # The pool comes first, as it may have less than a slot in a period.
    shares, counts = {}, {}
    if pool["weight"]:
        # The rows that are due before the first of the small sources has no more.
        due_before = F.ceil(pool["end"] * F.col("weight") - _phase("source"))
        counts[OTHER] = small.agg(F.sum(F.least("n", F.greatest(due_before, F.lit(0))))).first()[0]
        shares[OTHER] = pool["weight"]
    shares |= {r["source"]: r["weight"] for r in named}
    counts |= {r["source"]: r["n"] for r in named}
    schedule = Schedule(shares or {OTHER: 1.0}, period)
    # A source is less than two blocks of the schedule off, so these are half as large.
    half = max(1, block_rows // 2)
    # The first slot that its source can no longer fill with a whole block.
    horizon = min((schedule.slot(name, n // half) for name, n in counts.items()), default=0)

    def in_source(table: DataFrame, name: str) -> DataFrame:
        chunks = F.ceil(F.col("n") / CHUNK_ROWS)
        return _numbered(table, "source", F.pmod("h", chunks), ["h", field(id_col)], name)

    placed = in_source(rows.where(own).join(F.broadcast(sources.where(own)), "source"), "place") \
        .select("row", F.col("source").alias("mix_source"), "place")
    if pool["weight"]:
        # With weight w of the pool, row k is released at k / w and must run before
        # (k + 1) / w.  One row is due per unit of time until sources run out.
        due = (F.col("number") + _phase("source")) * pool["weight"] / F.col("weight")
        others = in_source(rows.where(~own).join(small, "source"), "number").withColumn("due", due)
        others = _numbered(others.withColumn("mix_source", F.lit(OTHER)), "mix_source",
                           F.floor(F.col("due") / CHUNK_ROWS), ["due", "source", "number"], "place")
        placed = placed.unionByName(others.select("row", "mix_source", "place"))

    @F.pandas_udf("long")
    def slot_of(names: pd.Series, blocks: pd.Series) -> pd.Series:
        pairs = list(zip(names, blocks, strict=True))
        slots = {pair: schedule.slot(*pair) for pair in dict.fromkeys(pairs)}
        return pd.Series([slots[pair] for pair in pairs], dtype="int64")

    placed = placed.withColumn("slot", slot_of("mix_source", F.floor(F.col("place") / half)))
    return placed.select("row", "mix_source", "slot", "place", (F.col("slot") < horizon).alias("balanced"))


def in_mixed_order(docs: DataFrame, **options) -> DataFrame:
    """``docs``, columns unchanged, with its rows in the order of the mix: across
    partitions, and so across the files written from them, and within each."""
    mixed = mix_sources(docs, **options)
    return mixed.repartitionByRange("slot").sortWithinPartitions("slot", "place").select("row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in a mix of all sources."""
    docs = documents(spark, root).select("doc_id", "source")
    return mix_sources(docs).select("row.*", "mix_source", "slot", "place", "balanced")
