"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequer.llm.storage import saved


def _with_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Add to each link (``a``, ``b``) the smallest of ``a`` and all its neighbours."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node
    of ``links`` (columns ``a`` and ``b``, in any order; nulls link nothing).

    Two steps alternate until nothing changes: each node hands its larger
    neighbours to the smallest one, then each node joins its smaller
    neighbours to the smallest of them. Every round is written to the shared
    folder, and the number of rounds grows with the logarithm of the longest
    path.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = saved(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        larger = _with_smallest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = saved(larger.distinct(), "links")
        smaller = _with_smallest_neighbour(larger)
        joined = smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smaller.select("a", "m"))
        links = saved(joined.where("a <> b").distinct(), "links")
