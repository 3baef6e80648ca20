"""Items that occur in the same groups: pair counts over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.ordering import top_n_per_group


def pair_counts(rows: DataFrame, group: str, item: str, block_items: int = 256) -> DataFrame:
    """``first, second, n``: in how many groups each two different items occur together, with first < second.

    Repeated rows count once.  The items of a group are cut into blocks of about ``block_items`` and every two blocks meet
    in a place of their own, so even the pairs of one huge group are spread over all tasks.  Each task adds up its pairs
    before they leave it.  Rows without a group or an item are left out.
    """
    members = rows.select(F.col(group).alias("_group"), F.col(item).alias("_item")).dropna().distinct()
    sizes = members.groupBy("_group").agg(F.count("*").alias("_n")).filter("_n > 1")
    blocks = F.ceil(F.col("_n") / block_items).cast("int")
    # Which block an item is in depends on the item alone, so its rows need not be numbered.
    dealt = members.join(sizes, "_group").select(
        "_group", "_item", blocks.alias("_blocks"), F.pmod(F.xxhash64("_item"), blocks).cast("int").alias("_own")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    met = dealt.select("_group", "_item", "_own", other.alias("_other")).select(
        "_group", "_item", "_own", F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high")
    )
    sides = [F.collect_list(F.when(F.col("_own") == F.col(s), F.col("_item"))).alias(f"{s}_items") for s in ("_low", "_high")]
    meeting = met.groupBy("_group", "_low", "_high").agg(*sides)
    left, right = F.explode("_low_items").alias("_a"), F.explode("_high_items").alias("_b")
    pairs = meeting.select("_low", "_high", "_high_items", left).select("_low", "_high", "_a", right)
    # Within one block each pair comes in both orders, between two blocks in one.
    pairs = pairs.filter((F.col("_low") != F.col("_high")) | (F.col("_a") < F.col("_b")))
    return pairs.groupBy(F.least("_a", "_b").alias("first"), F.greatest("_a", "_b").alias("second")).agg(F.count("*").alias("n"))


def most_often_together(rows: DataFrame, group: str, item: str, k: int = 5, block_items: int = 256) -> DataFrame:
    """``item, rank, other, n``: for each item the ``k`` others that share the most groups with it, ties by name."""
    counts = pair_counts(rows, group, item, block_items)
    both = F.explode(F.array(F.struct(F.col("first").alias("item"), F.col("second").alias("other")),
                             F.struct(F.col("second").alias("item"), F.col("first").alias("other"))))
    directed = counts.select(both.alias("_p"), "n").select("_p.*", "n")
    return top_n_per_group(directed, ["item"], [F.col("n").desc(), F.col("other")], k).select("item", "rank", "other", "n")
