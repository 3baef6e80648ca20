"""Connected components of links between rows, without bringing the links to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.tables import stored


def _hang(edges: DataFrame, sides: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node."""
    lowest = stored(sides.groupBy("a").agg(F.min("b").alias("low")), "lowest")
    low = F.least("a", "low")
    if larger_only:
        return sides.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), low.alias("b")).distinct()
    below = edges.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return below.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two long columns), the component being its smallest node.

    Alternates two steps until nothing changes: the larger neighbours of each node are linked to the smallest node
    around it, then its smaller neighbours are.  Each component thus shrinks to a star in few rounds, of which every
    one is stored.  Links with a NULL end or to itself are ignored.
    """
    first, second = links.columns
    edges = links.filter(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("a"), F.least(first, second).alias("b")
    )
    edges = stored(edges.distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = stored(_hang(edges, both, larger_only=True), "links")
        edges = stored(_hang(hung, hung, larger_only=False), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
