"""Recommendations from usage: only new items, whole lists, and better than popularity where tastes differ."""

import os
import random

from pyspark.sql import functions as F

from kiln.operators.recommend import hit_rate, hold_out, recommend_items
from kiln.plans import usage

USES = "user string, item string, strength double"


def tastes(users=240, groups=6, own=12, common=10):
    """Made-up uses: every group of users has items of its own, and all use some of the same common ones."""
    draw = random.Random(5)
    rows = []
    for u in range(users):
        items = [f"own-{u % groups}-{i}" for i in draw.sample(range(own), 9)]
        items += [f"common-{i}" for i in draw.sample(range(common), 5)]
        rows += [(f"user-{u}", item, draw.uniform(1, 3)) for item in items]
    return rows


def test_beats_popularity_on_held_out_uses(spark):
    uses = spark.createDataFrame(tastes(), USES)
    known, held = (df.checkpoint() for df in hold_out(uses, "user", "item"))
    assert held.count() == 240 and known.count() == uses.count() - 240
    recommended = recommend_items(known, "user", "item", "strength", 5, factors=8)
    ranked = [r["item"] for r in known.groupBy("item").count().orderBy(F.desc("count"), "item").collect()]
    used = {r["user"]: set(r["items"]) for r in known.groupBy("user").agg(F.collect_set("item").alias("items")).collect()}
    popular = [(u, i) for u, own in used.items() for i in [i for i in ranked if i not in own][:5]]
    by_count = hit_rate(spark.createDataFrame(popular, "user string, item string"), held, "user", "item")
    assert hit_rate(recommended, held, "user", "item") > by_count + 0.1


def test_new_items_only_and_whole_lists(spark):
    # One user has used all but two of the 40 items, another a single one; rows without a name are skipped.
    rows = [("many", f"i{n:02}", 1.0) for n in range(38)] + [("one", "i38", 1.0), ("two", "i38", 2.0), ("two", "i39", 1.0)]
    uses = spark.createDataFrame(rows + [(None, "i01", 1.0), ("one", None, 1.0)], USES)
    found = recommend_items(uses, "user", "item", "strength", 5).collect()
    lists = {u: sorted((r["rank"], r["item"]) for r in found if r["user"] == u) for u in ("many", "one", "two")}
    assert {i for _, i in lists["many"]} == {"i38", "i39"}
    assert all([n for n, _ in lists[u]] == [1, 2, 3, 4, 5] for u in ("one", "two"))
    assert not {(r["user"], r["item"]) for r in found} & {(u, i) for u, i, _ in rows}
    assert len(found) == 12


def test_no_uses(spark):
    empty = spark.createDataFrame([], USES)
    out = recommend_items(empty, "user", "item", "strength")
    assert out.columns == ["user", "item", "rank", "score"] and out.count() == 0
    known, held = hold_out(empty, "user", "item")
    assert hit_rate(known, held, "user", "item") == 0


def test_every_device_gets_apps(spark, data_root):
    folder = os.path.join(data_root, "odd")
    table = spark.read.parquet(os.path.join(folder, "app_usage.parquet"))
    found = usage.usage_recommend_apps(spark, folder, 3)
    devices = table.select("aid").dropna().distinct().count()
    assert found.groupBy("aid").count().filter("count = 3").count() == devices
    assert found.join(table, ["aid", "pkgname"]).isEmpty()
