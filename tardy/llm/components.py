"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.store import stored


def _to_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """Replace each link (node, other) by one from ``other`` to the node's least neighbour."""
    return links.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b")).where("a <> b")


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``); the root is the least node.

    Alternates two steps until nothing changes: connect a node's larger
    neighbours, then its smaller ones, to the least neighbour. Each step keeps
    the components and flattens them towards stars; the number of steps grows
    with the logarithm of the size. Links of a node with itself, repeated links
    and an empty table are allowed. The links and each round are written to the
    shared folder, so a lost executor never repeats earlier rounds, and all
    branches of a round see the same links even if computing them again would
    give others.
    """
    links, before = stored(links.select("a", "b").where("a <> b").distinct()), None
    while True:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = _to_least(both.where("other > node"), least).distinct()
        down = large.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        least = down.groupBy("node").agg(F.min("other").alias("least"))
        small = _to_least(down, least).union(least.select("node", "least"))
        links = stored(small.distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        before = now
