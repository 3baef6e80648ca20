"""Output layout: part columns for custom partitioners, key ranges, hot-key spreading and bucket samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def partition_by_prefix(df: DataFrame, col: str, mapping: dict[str, int], default: int = 0, length: int = 3) -> DataFrame:
    """``part`` from the first ``length`` characters of ``col``; unknown prefixes get ``default``."""
    prefix = F.substring(F.col(col), 1, length)
    part: Column = F.lit(default)
    for text, number in reversed(list(mapping.items())):
        part = F.when(prefix == text, F.lit(number)).otherwise(part)
    return df.withColumn("part", part.cast("int"))


def partition_by_parity(df: DataFrame, col: str) -> DataFrame:
    """``part`` 0 when ``col % 2 == 1`` (truncated remainder), else 1, so negative odd values go to 1."""
    return df.withColumn("part", F.when(F.col(col) % 2 == 1, F.lit(0)).otherwise(F.lit(1)).cast("int"))


def partition_by_suffix(df: DataFrame, col: str, mapping: dict[str, int], default: int = 0) -> DataFrame:
    """``part`` by the ending of ``col``: the first suffix in ``mapping`` that matches wins."""
    part: Column = F.lit(default)
    for suffix, number in reversed(list(mapping.items())):
        part = F.when(F.col(col).endswith(suffix), F.lit(number)).otherwise(part)
    return df.withColumn("part", part.cast("int"))


def resize_output(df: DataFrame, n: int, shuffle: bool = True) -> DataFrame:
    """Change the partition (and output file) count; without a shuffle it can only shrink.

    With a shuffle, row i of the table goes to part i mod ``n``, so no part is empty if there are ``n`` rows.
    """
    if not shuffle:
        return df.coalesce(n)
    # The id holds the partition in its upper bits and the row's place in the partition in the lower 33.
    marked = df.withColumn("_id", F.monotonically_increasing_id())
    part = F.shiftright("_id", 33)
    starts, start = [], 0
    for row in marked.groupBy(part.alias("p")).count().orderBy("p").collect():
        starts.append((row["p"], start))
        start += row["count"]
    if not starts:
        return df.repartition(n)
    before = F.create_map(*[F.lit(x) for pair in starts for x in pair])
    place = F.element_at(before, part) + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return marked.repartitionById(n, F.pmod(place, F.lit(n)).cast("int")).drop("_id")


def distribute_by(df: DataFrame, cols: Sequence[str], n: int | None = None) -> DataFrame:
    """Equal keys in one partition, unsorted."""
    return df.repartition(n, *cols) if n else df.repartition(*cols)


def key_split_points(df: DataFrame, key: str, prefix_len: int, n: int) -> DataFrame:
    """Boundaries of ``n`` balanced key ranges from a histogram of key prefixes.

    Boundary ``i`` is the first prefix (by bytes) whose cumulative row count reaches ``i * T / n``.  The
    histogram has one row per distinct prefix, so the running sum over it is small.
    """
    hist = df.groupBy(F.substring(F.col(key), 1, prefix_len).alias("prefix")).agg(F.count(F.lit(1)).alias("_c"))
    total = df.select(F.count(F.lit(1))).scalar()
    cum = F.sum("_c").over(Window.orderBy("prefix").rowsBetween(Window.unboundedPreceding, 0))
    ranked = (
        hist.withColumn("_cum", cum).withColumn("_prev", F.col("_cum") - F.col("_c")).withColumn("_total", total)
    )
    # Split numbers i with prev * n < i * T <= cum * n belong to this prefix (exact integer division).
    lo = F.expr(f"(_prev * {int(n)}) div _total") + 1
    hi = F.least(F.expr(f"(_cum * {int(n)}) div _total"), F.lit(n - 1))
    return ranked.filter(hi >= lo).select(
        F.explode(F.sequence(lo.cast("int"), hi.cast("int"))).alias("split_no"), F.col("prefix").alias("boundary")
    )


def partition_by_ranges(df: DataFrame, key: str, splits: Sequence[str], out: str = "range_no") -> DataFrame:
    """Range number of each row: how many split points are ``<=`` the key, so ranges are ``[lower, upper)``."""
    points = F.array(*[F.lit(s) for s in splits])
    return df.withColumn(out, F.size(F.filter(points, lambda s: s <= F.col(key))).cast("int"))


def spread_keys(df: DataFrame, key: str) -> DataFrame:
    """Two one-to-one rekeyings against hot spots: an MD5 prefix and character reversal."""
    return df.withColumn(
        "md5_key", F.concat(F.substring(F.md5(F.col(key).cast("binary")), 1, 8), F.lit("_"), F.col(key))
    ).withColumn("reversed_key", F.reverse(F.col(key)))


def bucket_hash(col: str) -> Column:
    """A bucket hash other engines can reproduce: the first 8 hex digits of the MD5, as unsigned integer."""
    return F.conv(F.substring(F.md5(F.col(col).cast("binary")), 1, 8), 16, 10).cast("bigint")


def bucket_sample(df: DataFrame, col: str, x: int, y: int) -> DataFrame:
    """Repeatable sample: bucket ``x`` (from 1) of ``y`` by the hash of ``col``."""
    return df.filter(F.pmod(bucket_hash(col), F.lit(y)) == x - 1)
