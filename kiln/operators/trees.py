"""Forest rollups from an adjacency table ``(id, parent_id)`` by doubling the distance looked up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def subtree_sums(nodes: DataFrame, value: str, id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """``(id, total)``: the sum of ``value`` over each node and all its descendants; NULL on and under a cycle.

    Every node keeps the sum of what lies less than d levels below it and its ancestor d levels up, which starts with
    its own value and its parent.  Nodes d levels down hold the next d levels, so adding their sums doubles d.  There is
    one row per node in every round and a round per doubling of the depth.  A parent id without a node makes a root.
    """
    ids = nodes.select(F.col(id_col).alias("up"))
    own = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("up"), F.col(value).cast("long").alias("total"))
    rooted = own.join(ids, "up", "left_semi").select("id", "up")
    state = own.select("id", "total").join(rooted, "id", "left").checkpoint()
    most, reached = state.count(), 1
    # After as many levels as there are nodes, only those whose line of ancestors never ends still have one.
    while reached <= most and not state.filter("up IS NOT NULL").isEmpty():
        # Sums of endless lines may leave 64 bits; they are not used.
        below = state.filter("up IS NOT NULL").groupBy(F.col("up").alias("id")).agg(F.try_sum("total").alias("_below"))
        higher = state.select(F.col("id").alias("up"), F.col("up").alias("_higher"))
        summed = state.join(below, "id", "left").select(
            "id", "up", F.try_add("total", F.coalesce("_below", F.lit(0))).alias("total")
        )
        state = summed.join(higher, "up", "left").select("id", F.col("_higher").alias("up"), "total").checkpoint()
        reached *= 2
    return state.select(F.col("id").alias(id_col), F.when(F.col("up").isNull(), F.col("total")).alias("total"))


def bundle_rollup(nodes: DataFrame, price: str = "price", discount: str = "discount",
                  id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """Cost of every node: a leaf costs its price (NULL as 0) minus its discount; a bundle costs the sum of
    its children's costs minus its own discount.  Equivalently, the subtree sum of leaf prices minus every
    discount in the subtree."""
    parents = nodes.select(F.col(parent_col).alias(id_col)).filter(F.col(id_col).isNotNull()).distinct()
    flagged = nodes.join(parents.withColumn("_has_children", F.lit(True)), id_col, "left")
    own = F.when(F.col("_has_children").isNull(), F.coalesce(F.col(price), F.lit(0))).otherwise(F.lit(0)) - F.col(discount)
    valued = flagged.withColumn("_value", own)
    sums = subtree_sums(valued, "_value", id_col, parent_col)
    return sums.select(id_col, F.col("total").alias("cost"))
