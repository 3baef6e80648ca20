"""Keyed and global aggregations; all rely on Spark's partial (map-side) aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kiln.functions.text import code_points, split_keep_inner


def explode_tokens(df: DataFrame, col: str, sep: str = " ", out: str = "word") -> DataFrame:
    """One row per token of ``col`` split on ``sep`` (Java split semantics)."""
    return df.select(F.explode(split_keep_inner(col, sep)).alias(out))


def word_count(lines: DataFrame, col: str = "line", sep: str = " ") -> DataFrame:
    """Count tokens split on one separator, no case folding; partial counts are merged after the shuffle."""
    return explode_tokens(lines, col, sep).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def char_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """Frequency of every code point in a text column."""
    return (
        lines.select(F.explode(code_points(col)).alias("ch"))
        .groupBy("ch")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def group_tokens(lines: DataFrame, col: str, needle: str, sep: str = " ") -> DataFrame:
    """Tokens of the lines containing ``needle``, each with one ``1`` per occurrence.

    The ones are counted first and expanded afterwards, so no single task gathers a hot word's rows.
    """
    kept = lines.filter(F.col(col).contains(needle))
    counts = word_count(kept, col, sep)
    return counts.select("word", F.array_repeat(F.lit(1), F.col("count").cast("int")).alias("ones"))


def traffic_totals(records: DataFrame, key: str = "phone", up: str = "up", down: str = "down") -> DataFrame:
    """Per subscriber: upload sum, download sum and their total."""
    return (
        records.groupBy(key)
        .agg(F.sum(up).alias("up"), F.sum(down).alias("down"))
        .withColumn("total", F.col("up") + F.col("down"))
    )


def max_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Highest ``value`` per key (NULLs ignored); keys with no value are left out."""
    return df.filter(F.col(value).isNotNull()).groupBy(key).agg(F.max(value).alias(value))


def avg_by_key(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Mean of ``value`` per key as a double; keys with no value are left out."""
    return df.filter(F.col(value).isNotNull()).groupBy(key).agg(F.avg(value).cast("double").alias(out))


def global_totals(df: DataFrame, col: str) -> DataFrame:
    """Whole-table row count, sum and maximum."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.sum(col).alias(f"{col}_sum"), F.max(col).alias(f"{col}_max")
    )


def collect_matching(df: DataFrame, keys: Sequence[str], col: str, predicate: Column, out: str) -> DataFrame:
    """Per group, every matching value (duplicates kept) sorted ascending by bytes."""
    return df.filter(predicate).groupBy(*keys).agg(F.sort_array(F.collect_list(col)).alias(out))


def job_counters(df: DataFrame, counters: dict[str, Column], name: str = "counters") -> tuple[DataFrame, Observation]:
    """Attach named conditional counts to a pass over ``df``; read them from the Observation after an action."""
    obs = Observation(name)
    observed = df.observe(obs, *[F.count_if(cond).alias(n) for n, cond in counters.items()])
    return observed, obs


def grouping_sets(df: DataFrame, sets: Sequence[Sequence[str]], cols: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Several groupings in one result with ``gid`` = Spark's grouping id over ``cols``."""
    return df.groupingSets([[F.col(c) for c in s] for s in sets], *cols).agg(
        F.grouping_id(*cols).cast("int").alias("gid"), *aggs
    )


def salted_aggregate(df: DataFrame, key: str, value: str, salts: int = 32) -> DataFrame:
    """Per-key count, sum, min, max and mean in two stages: by (key, salt), then by key.

    The salt comes from a hash of the row, so a dominant key is spread over ``salts`` tasks in the first stage
    and the second stage merges at most ``salts`` partial rows per key.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts))
    partial = df.withColumn("_salt", salt).groupBy(key, "_salt").agg(
        F.count(F.lit(1)).alias("_runs"),
        F.sum(value).alias("_sum"),
        F.count(value).alias("_cnt"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
    )
    return partial.groupBy(key).agg(
        F.sum("_runs").alias("runs"),
        F.sum("_sum").alias(f"{value}_sum"),
        F.min("_min").alias(f"{value}_min"),
        F.max("_max").alias(f"{value}_max"),
        (F.sum("_sum") / F.sum("_cnt")).cast("double").alias(f"{value}_avg"),
    )


def count_distinct(df: DataFrame, keys: Sequence[str], col: str, out: str) -> DataFrame:
    """Exact distinct count per group; Spark first groups by (keys, value), which splits a dominant key."""
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(out))


def apply_transfers(transfers: DataFrame, src: str = "src", dst: str = "dst", amount: str = "amount") -> DataFrame:
    """Closing balance per account: each transfer is a debit leg and a credit leg, summed per account."""
    legs = transfers.select(
        F.explode(
            F.array(
                F.struct(F.col(src).alias("account"), (-F.col(amount)).alias("delta")),
                F.struct(F.col(dst).alias("account"), F.col(amount).alias("delta")),
            )
        ).alias("leg")
    )
    return legs.groupBy(F.col("leg.account").alias("account")).agg(F.sum("leg.delta").alias("balance"))


def latest_by_key(log: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Current value per key: the value of the greatest ``order`` tuple (a compacted log)."""
    return log.groupBy(*keys).agg(F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias(value))


def next_offsets(commits: DataFrame, keys: Sequence[str], offset: str = "offset") -> DataFrame:
    """Resume position per key: highest committed offset plus one; rewinds never lower it."""
    return commits.groupBy(*keys).agg((F.max(offset) + 1).alias("next_offset"))
