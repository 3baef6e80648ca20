"""Recommendations from implicit feedback: what someone may like, judged by what they and others used."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.ordering import top_n_per_group, with_position


def fit_factors(uses: DataFrame, factors: int, rounds: int, weight: float, penalty: float, seed: int) -> ALSModel:
    """Factorize numbered uses ``user_no, item_no, strength`` by alternating least squares.

    A use counts as a liking in which trust grows by ``weight`` times its strength; what was never used counts as a
    disliking with little trust.
    """
    blocks = max(10, uses.sparkSession.sparkContext.defaultParallelism)
    return ALS(
        rank=factors, maxIter=rounds, regParam=penalty, alpha=weight, implicitPrefs=True, seed=seed,
        userCol="user_no", itemCol="item_no", ratingCol="strength", numUserBlocks=blocks, numItemBlocks=blocks,
    ).fit(uses)


def unused_items(model: ALSModel, uses: DataFrame, k: int) -> DataFrame:
    """The best ``k`` items for each user among those that they have not used: ``user_no, item_no, score, rank``.

    A user of n items needs their best n + k to be sure of k new ones.  Users are taken in bands, by powers of two of n,
    so that one user of very many items doesn't lengthen everybody's list.  There are 31 bands at most.
    """
    used = uses.groupBy("user_no").agg(F.count(F.lit(1)).alias("n"))
    used = used.withColumn("band", F.floor(F.log2("n")).cast("int")).checkpoint()
    bands = sorted(row["band"] for row in used.select("band").distinct().collect())
    lists = [model.recommendForUserSubset(used.filter(F.col("band") == b), k + (2 << b)) for b in bands]
    every = reduce(DataFrame.unionAll, lists).select("user_no", F.inline("recommendations"))
    fresh = every.withColumnRenamed("rating", "score").join(uses, ["user_no", "item_no"], "left_anti")
    return top_n_per_group(fresh, ["user_no"], [F.col("score").desc(), F.col("item_no")], k)


def recommend_items(
    uses: DataFrame, user: str, item: str, strength: str, k: int = 10, factors: int = 4, rounds: int = 10,
    weight: float = 1.0, penalty: float = 0.1, seed: int = 7,
) -> DataFrame:
    """For every user the ``k`` items they haven't used that suit them best: ``user, item, rank, score``.

    ``uses`` has one row per user and item with the ``strength`` of the use, a number above 0.  Rows without a user or an
    item are skipped.  A user who has used nearly everything gets fewer than ``k`` rows; without uses there are none.

    More ``factors`` tell finer tastes apart, but learn chance from users with few items: compare ``hit_rate`` on held-out
    uses before raising them.
    """
    known = uses.select(user, item, F.col(strength).cast("float").alias("strength")).dropna(subset=[user, item])
    # The model wants whole numbers for names.
    users = with_position(known.select(user).distinct(), [user], "user_no")
    items = with_position(known.select(item).distinct(), [item], "item_no")
    users, items = (df.withColumn(c, F.col(c).cast("int")) for df, c in ((users, "user_no"), (items, "item_no")))
    numbered = known.join(users, user).join(items, item).select("user_no", "item_no", "strength").checkpoint()
    if numbered.isEmpty():
        return known.select(user, item, F.lit(0).alias("rank"), F.lit(0.0).cast("float").alias("score"))
    best = unused_items(fit_factors(numbered, factors, rounds, weight, penalty, seed), numbered, k)
    return best.join(users, "user_no").join(items, "item_no").select(user, item, "rank", "score")


def hold_out(uses: DataFrame, user: str, item: str, at_least: int = 3) -> tuple[DataFrame, DataFrame]:
    """Split off one use, chosen by hash, of every user of ``at_least`` items: the other uses, and those held out."""
    order = [F.xxhash64(user, item), F.col(item)]
    counted = uses.groupBy(user).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= at_least)
    held = top_n_per_group(uses.join(counted, user), [user], order, 1).select(user, item)
    return uses.join(held, [user, item], "left_anti"), held


def hit_rate(recommended: DataFrame, held: DataFrame, user: str, item: str) -> float:
    """The share of held-out uses that were recommended; 0 if none was held out."""
    found = held.join(recommended.select(user, item, F.lit(1).alias("_hit")), [user, item], "left")
    return found.select(F.coalesce(F.avg(F.coalesce("_hit", F.lit(0))), F.lit(0.0))).first()[0]
