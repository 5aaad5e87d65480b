"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigsense.llm.tables import stored


HUB_LINKS = 1 << 20


def _hang(links: DataFrame, upward: bool, hub_links: int | None) -> DataFrame:
    """Link each node's larger (``upward``) or smaller neighbours to the smallest
    node known around it.  Nodes with more than ``hub_links`` links, if given, are
    dealt into parts of about that many."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else \
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")).select("a", F.least("a", "m").alias("m"), "n")
    if hub_links is None:
        joined = both.join(least, "a")
    else:
        least = least.withColumn("parts", F.ceil(F.col("n") / hub_links))
        # At most one hub for every hub_links links.
        hubs = F.broadcast(least.where("parts > 1").select("a", "parts"))
        dealt = both.join(hubs, "a", "left").select(
            "a", "b", F.pmod(F.xxhash64("b"), F.coalesce("parts", F.lit(1))).alias("part"))
        copies = least.select("a", "m", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
        joined = dealt.join(copies, ["a", "part"])
    if upward:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame, hub_links: int = HUB_LINKS) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), the component being
    its smallest node.

    Two steps alternate until nothing changes: each node first passes its
    smallest neighbour to its larger ones, then to its smaller ones.  Every
    component becomes a star around its smallest node after a number of rounds
    that grows with the logarithm of its size.  No task holds all
    links of a large one."""
    current, before = stored(links.select("a", "b").where("a <> b").distinct(), "links"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        # No node has more links than there are.
        limit = hub_links if state[0] > hub_links else None
        current = stored(_hang(_hang(current, True, limit), False, limit), "links")
    stars = current.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
