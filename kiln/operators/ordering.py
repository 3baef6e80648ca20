"""Sorting, positions, top-k and window columns without funnelling data through one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_position(
    df: DataFrame, order: Sequence[Column | str], pos_col: str = "pos", restart_by: str | None = None
) -> DataFrame:
    """Totally order ``df`` and number its rows 1..n in that order.

    The sort is a range-partitioned ``orderBy``; each row is tagged with its partition and index, and the
    sorted rows are checkpointed so the tags are fixed.  Positions are the row index plus the number of rows
    in earlier partitions, from a table with one row per partition (small, broadcast).  No window spans the
    whole table.  With ``restart_by`` (a column that leads ``order``) numbering restarts for each value.
    """
    tagged = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part_no", F.shiftright("_rid", _ROW_BITS)).checkpoint()
    counts = tagged.groupBy("_part_no").agg(F.count(F.lit(1)).alias("_n"))
    # One row per Spark partition, so this window is tiny.
    offsets = counts.select(
        "_part_no",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part_no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local_index = F.col("_rid") - F.shiftleft(F.col("_part_no"), _ROW_BITS)
    out = tagged.join(F.broadcast(offsets), "_part_no").withColumn(
        pos_col, F.col("_offset") + local_index + 1
    )
    if restart_by is not None:
        firsts = out.groupBy(restart_by).agg(F.min(pos_col).alias("_first"))
        out = out.join(F.broadcast(firsts), restart_by).withColumn(pos_col, F.col(pos_col) - F.col("_first") + 1)
        out = out.drop("_first")
    return out.drop("_rid", "_part_no", "_offset")


def write_in_order(df: DataFrame, order: Sequence[Column | str], path: str, pos_col: str = "pos",
                   key_col: str = "order_key", partition_by: str | None = None) -> DataFrame:
    """Write ``df`` totally ordered by ``order`` and return it read back with 1-based positions.

    Files in name order hold the rows in order, each row carrying ``key_col``, an increasing key (task index
    in the high bits, row index in the low ones).  The write is the only materialization: positions are the
    row index plus the row counts of earlier tasks, from a table with one row per task.  With
    ``partition_by`` (a column that leads ``order``) each value gets its own folder and numbering restarts
    in each.
    """
    tagged = df.orderBy(*order).withColumn(key_col, F.monotonically_increasing_id())
    writer = tagged.write.partitionBy(partition_by) if partition_by else tagged.write
    writer.parquet(path)
    stored = df.sparkSession.read.parquet(path).withColumn("_part_no", F.shiftright(key_col, _ROW_BITS))
    counts = stored.groupBy("_part_no").agg(F.count(F.lit(1)).alias("_n"))
    # One row per writing task, so this window is tiny.
    offsets = counts.select(
        "_part_no",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part_no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local_index = F.col(key_col) - F.shiftleft(F.col("_part_no"), _ROW_BITS)
    out = stored.join(F.broadcast(offsets), "_part_no").withColumn(
        pos_col, F.col("_offset") + local_index + 1
    ).drop("_part_no", "_offset")
    if partition_by:
        firsts = out.groupBy(partition_by).agg(F.min(pos_col).alias("_first"))
        out = out.join(F.broadcast(firsts), partition_by).withColumn(
            pos_col, F.col(pos_col) - F.col("_first") + 1
        ).drop("_first")
    return out


def file_positions(df: DataFrame, file_col: str = "file", pos_col: str = "pos") -> DataFrame:
    """Tag each row with its Spark partition (the output file it will be written to) and 1-based index."""
    rid = F.monotonically_increasing_id()
    return (
        df.withColumn("_rid", rid)
        .withColumn(file_col, F.shiftright("_rid", _ROW_BITS).cast("int"))
        .withColumn(pos_col, F.col("_rid") - F.shiftleft(F.shiftright("_rid", _ROW_BITS), _ROW_BITS) + 1)
        .drop("_rid")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1, rank_col: str = "rank"
) -> DataFrame:
    """First ``n`` rows of each group in ``order``.  Spark limits each group on the map side first."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, pos_col: str | None = "pos") -> DataFrame:
    """Global top-k: each task keeps its best ``k``, then one small merge; ``pos`` is 1..k."""
    best = df.orderBy(*order).limit(k)
    if pos_col is None:
        return best
    # At most k rows remain, so a window without partitioning is cheap here.
    return best.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)))


def secondary_sort(df: DataFrame, key: str, order: Sequence[Column], n: int | None = None) -> DataFrame:
    """Equal keys in one partition, rows sorted by key and then ``order`` inside each partition."""
    parts = df.repartition(n, key) if n else df.repartition(key)
    return parts.sortWithinPartitions(F.col(key), *order)


def order_by(df: DataFrame, cols: Sequence[Column | str]) -> DataFrame:
    """Total order across all output files (range partitioning, then a sort inside each range)."""
    return df.orderBy(*cols)


def sort_by(df: DataFrame, cols: Sequence[Column | str]) -> DataFrame:
    """Order within each output file only."""
    return df.sortWithinPartitions(*cols)


def cluster_by(df: DataFrame, cols: Sequence[str], n: int | None = None) -> DataFrame:
    """Distribute and sort on the same columns."""
    parts = df.repartition(n, *cols) if n else df.repartition(*cols)
    return parts.sortWithinPartitions(*cols)


def window_columns(df: DataFrame, keys: Sequence[str], order: Sequence[Column], exprs: dict) -> DataFrame:
    """Add window columns; ``exprs`` maps a name to a function of the window spec."""
    w = Window.partitionBy(*keys).orderBy(*order)
    for name, make in exprs.items():
        df = df.withColumn(name, make(w))
    return df


def keyed_scan(
    df: DataFrame, key: str, order: str, value: Column, kind: str, out: str,
    inclusive: bool = True, chunk_width: int | None = 1 << 20,
) -> DataFrame:
    """A running scan per key in ``order`` without putting a whole key in one task.

    ``kind`` is ``"sum"`` (running sum, NULL counted as 0) or ``"last"`` (last non-NULL value).  Rows are cut
    into chunks of ``chunk_width`` consecutive ``order`` values; each chunk is scanned by its own window, and
    what enters a chunk comes from a scan over the per-chunk summaries (one row per key and chunk).  With
    ``inclusive=False`` the current row is left out.  ``order`` must be an integer column.  With
    ``chunk_width=None`` a single window per key is used, for data whose largest key is known to be small.
    """
    if chunk_width is None:
        frame = Window.partitionBy(key).orderBy(order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow if inclusive else -1
        )
        if kind == "sum":
            return df.withColumn(out, F.coalesce(F.sum(value).over(frame), F.lit(0)))
        if kind == "last":
            return df.withColumn(out, F.last(value, ignorenulls=True).over(frame))
        raise ValueError(f"unknown scan kind {kind}")
    v = "_scan_v"
    data = df.withColumn(v, value).withColumn("_chunk", F.floor(F.col(order) / chunk_width).cast("bigint"))
    if kind == "sum":
        summary = data.groupBy(key, "_chunk").agg(F.sum(v).alias("_s"))
        entering = F.sum("_s")
    elif kind == "last":
        summary = data.groupBy(key, "_chunk").agg(F.max_by(F.col(v), F.when(F.col(v).isNotNull(), F.col(order))).alias("_s"))
        entering = F.last("_s", ignorenulls=True)
    else:
        raise ValueError(f"unknown scan kind {kind}")
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(key, "_chunk", entering.over(before).alias("_in"))
    local_frame = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
    joined = data.join(summary, [key, "_chunk"])
    if kind == "sum":
        result = F.coalesce(F.sum(v).over(local_frame), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0))
    else:
        result = F.coalesce(F.last(v, ignorenulls=True).over(local_frame), F.col("_in"))
    return joined.withColumn(out, result).drop(v, "_chunk", "_in")


def before_each(df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add what came before each row of its key in ``order``, without putting a whole key in one task.

    ``values`` maps a new column to ``("sum", value)``, the sum over the earlier rows (0 if none), or ``("last", value)``,
    the last non-NULL value among them.  The table is sorted by range, which cuts a large key into several parts; each
    part is scanned by its own window, and what enters it comes from one summary row per key and part.  NULL keys form
    a key of their own.
    """
    tagged = df.orderBy(*keys, *order).withColumn("_rid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part_no", F.shiftright("_rid", _ROW_BITS)).checkpoint()
    earlier = Window.partitionBy(*keys, "_part_no").orderBy("_rid").rowsBetween(Window.unboundedPreceding, -1)
    parts_before = Window.partitionBy(*keys).orderBy("_part_no").rowsBetween(Window.unboundedPreceding, -1)
    inside, per_part, entering = {}, [], []
    for name, (kind, value) in values.items():
        if kind == "sum":
            inside[name] = F.coalesce(F.sum(value).over(earlier), F.lit(0))
            per_part.append(F.sum(value).alias(name))
            entering.append(F.coalesce(F.sum(name).over(parts_before), F.lit(0)).alias(f"_in_{name}"))
        elif kind == "last":
            inside[name] = F.last(value, ignorenulls=True).over(earlier)
            per_part.append(F.max_by(value, F.when(value.isNotNull(), F.col("_rid"))).alias(name))
            entering.append(F.last(name, ignorenulls=True).over(parts_before).alias(f"_in_{name}"))
        else:
            raise ValueError(f"unknown scan kind {kind}")
    by = [*keys, "_part_no"]
    summary = tagged.groupBy(*by).agg(*per_part).select(*[F.col(k).alias(f"_of_{k}") for k in by], *entering)
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in by])
    joined = tagged.withColumns(inside).join(summary, same)
    combined = {
        name: F.col(name) + F.col(f"_in_{name}") if kind == "sum" else F.coalesce(name, f"_in_{name}")
        for name, (kind, _) in values.items()
    }
    return joined.withColumns(combined).select(*df.columns, *values)


def rank_traffic(totals: DataFrame, key: str = "phone") -> DataFrame:
    """Totals split by parity of ``up + down`` (odd to part 0) and numbered by total descending in each part.

    Ties all survive, ordered by key.
    """
    recomputed = totals.withColumn("total", F.col("up") + F.col("down"))
    parted = recomputed.withColumn("part", F.when(F.col("total") % 2 == 1, F.lit(0)).otherwise(F.lit(1)).cast("int"))
    return with_position(parted, [F.col("part"), F.col("total").desc(), F.col(key)], "pos", restart_by="part")
