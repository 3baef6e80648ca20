"""Splitting sorted keys into ranges of equal size, by a summary of all keys that can be merged."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_summaries(keys: pd.Series, weights: pd.Series, size: int) -> pd.DataFrame:
    """Sorted distinct keys with their weights, thinned to about ``size`` rows.

    A row that is left out gives its weight to the next key kept, so the weight up to any kept key stays exact.  Between
    two kept keys lies at most 1/``size`` of the whole weight, besides that of the second.
    """
    summed = pd.DataFrame({"key": keys, "weight": weights}).groupby("key", sort=True)["weight"].sum()
    if len(summed) <= size:
        return summed.reset_index()
    reached = summed.cumsum()
    share = reached.iloc[-1] / size
    # The last key of every share of the weight stays, and so does each key that holds a share by itself.
    step = (reached // share).astype("int64")
    last = (step != step.shift(-1)) | (summed >= share)
    kept = reached[last]
    return pd.DataFrame({"key": kept.index, "weight": kept.diff().fillna(kept.iloc[0]).astype("int64").to_numpy()})


def balanced_splits(df: DataFrame, key: str, ranges: int, size: int = 2048, fan_in: int = 32) -> list[str]:
    """Split points of ``ranges`` key ranges with about equally many rows, for ``partition_by_ranges``.

    Every task summarises its whole keys, then ``fan_in`` summaries are merged into one until one is left.  No range
    holds more than its share, ``ranges / size`` of one for each level of merging, and the rows of one key.  NULL keys
    don't count.  A key that holds several shares leaves out split points.
    """

    def summary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"key": pd.Series(dtype=str), "weight": pd.Series(dtype="int64")})
        for batch in batches:
            both = pd.concat([held, batch])
            held = merge_summaries(both["key"], both["weight"], 8 * size)
        yield merge_summaries(held["key"], held["weight"], size)

    schema = "key string, weight long"
    rows = df.select(F.col(key).alias("key"), F.lit(1).cast("long").alias("weight")).filter("key IS NOT NULL")
    found = rows.mapInPandas(summary, schema).withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = found.agg(F.max("_part")).first()[0]
    while parts:
        merged = found.repartitionById(parts // fan_in + 1, F.expr(f"_part div {fan_in}").cast("int")).drop("_part")
        found = merged.mapInPandas(summary, schema).withColumn("_part", F.spark_partition_id()).checkpoint()
        parts = parts // fan_in
    # One summary of at most about 2 * size rows.
    final = found.drop("_part").toPandas().sort_values("key")
    reached = final["weight"].cumsum()
    splits: list[str] = []
    for i in range(1, ranges):
        # A range ends before its split point, so the split is the first key that begins at the share or later.
        later = final["key"][reached - final["weight"] >= reached.iloc[-1] * i / ranges] if len(final) else final["key"]
        if len(later) and later.iloc[0] not in splits:
            splits.append(later.iloc[0])
    return splits
