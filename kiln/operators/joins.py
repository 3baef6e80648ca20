"""Joins: size-checked broadcast lookups, skew-tolerant shuffle joins and NULL-key bypass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def lookup_join(left: DataFrame, right: DataFrame, on: Sequence[str] | str, how: str = "left") -> DataFrame:
    """Join ``right`` onto ``left`` and let adaptive execution pick the strategy from measured sizes.

    Once the right side's shuffle stage has run, Spark knows its real size: under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold`` the join becomes a broadcast hash join, otherwise it
    stays a sort-merge join whose skewed partitions are split (``spark.sql.adaptive.skewJoin``).  Nothing is
    broadcast on an estimate, and no extra pass is spent measuring.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return left.join(right, keys, how)


def hot_keys(df: DataFrame, keys: Sequence[str], share: float = 0.001) -> DataFrame:
    """Key values holding at least ``share`` of the rows.  At most ``1/share`` rows, so safe to broadcast."""
    total = df.select(F.count(F.lit(1))).scalar()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= F.lit(total) * share)
        .select(*keys, F.lit(True).alias("_hot"))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salts: int = 32,
    share: float = 0.001,
) -> DataFrame:
    """Shuffle join that spreads hot keys of ``left`` over ``salts`` tasks.

    Rows of a hot key get a salt from a hash of the whole row; the matching ``right`` rows are copied once per
    salt.  Cold keys keep salt 0, and NULL keys (which never match) are spread by the row hash as well.  The
    result equals the plain join.
    """
    keys = list(keys)
    hot = F.broadcast(hot_keys(left.filter(_all_not_null(keys)), keys, share))
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = (
        left.join(hot, keys, "left")
        .withColumn(
            "_salt",
            F.when(F.col("_hot") | ~_all_not_null(keys), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)),
        )
        .drop("_hot")
    )
    salted_right = (
        right.join(hot, keys, "left")
        .withColumn(
            "_salt",
            F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
        )
        .drop("_hot")
    )
    cond = [salted_left[k] == salted_right[k] for k in keys]
    cond.append(salted_left["_salt"] == salted_right["_salt"])
    joined = salted_left.join(salted_right, cond, how)
    right_only = [c for c in right.columns if c not in keys]
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined.select(*[salted_left[c] for c in left.columns])
    return joined.select(*[salted_left[c] for c in left.columns], *[salted_right[c] for c in right_only])


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def null_bypass_join(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Left join where rows with a NULL key skip the shuffle: they cannot match, so they are appended as is."""
    matched = left.filter(F.col(key).isNotNull()).join(right, key, how)
    bypass = left.filter(F.col(key).isNull())
    return matched.unionByName(bypass, allowMissingColumns=True)


def null_salted_join(left: DataFrame, right: DataFrame, key: str, salts: int = 32) -> DataFrame:
    """Left join that scatters NULL keys and hot keys over ``salts`` tasks without changing the result."""
    return salted_join(left, right, [key], "left", salts=salts)


def equi_join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Ordinary SQL equi-join with fan-out; Spark picks the strategy and splits skewed partitions."""
    return left.join(right, on, how)


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per key: the one greatest in ``order`` (partial aggregation, no whole-group buffering)."""
    ordering = F.struct(*[F.col(c) for c in order])
    return df.groupBy(key).agg(
        *[F.max_by(F.col(c), ordering).alias(c) for c in keep]
    )


def shuffle_lookup_join(fact: DataFrame, dim: DataFrame, key: str, default=None) -> DataFrame:
    """Reduce-side left join: both sides hash-partitioned on ``key``; unmatched rows get ``default``.

    NULL keys bypass the shuffle (they cannot match), so they do not pile up in one task.
    """
    value_cols = [c for c in dim.columns if c != key]
    matched = fact.filter(F.col(key).isNotNull()).join(dim.hint("merge"), key, "left")
    out = matched.unionByName(fact.filter(F.col(key).isNull()), allowMissingColumns=True)
    if default is not None:
        for c in value_cols:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(default)))
    return out


def broadcast_lookup_join(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Map-side left join: Spark broadcasts the dimension when its measured size allows.

    A larger one is joined through a shuffle, with skewed partitions split.
    """
    return lookup_join(fact, dim, key, "left")


def decode_values(df: DataFrame, col: str, mapping: dict, out_col: str) -> DataFrame:
    """Replace codes from a small dictionary; an unknown code fails the job, naming the code."""
    table = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    found = F.try_element_at(table, F.col(col))
    unknown = F.concat(F.lit("unknown code: "), F.coalesce(F.col(col).cast("string"), F.lit("NULL")))
    # The check is a filter: it runs even when the decoded column is not selected.
    known = F.when(found.isNotNull(), F.lit(True)).otherwise(F.raise_error(unknown).cast("boolean"))
    return df.filter(known).withColumn(out_col, found)
