"""Queries over a versioned wide-column table kept as a change log.

A change row is ``(row_key, family, qualifier, ts, seq, op, value)`` with ``op`` one of ``put``,
``delete_column``, ``delete_family`` and ``delete_row``.  Visibility, applied once by :func:`versions`:

* each ``seq`` counts once (replayed rows are copies, so maxima ignore them and sums deduplicate first);
* a put is hidden by any delete in its scope whose ``ts`` is at or above the put's ``ts``;
* puts with NULL family or qualifier are ignored;
* among visible puts of one cell with equal ``ts`` only the highest ``seq`` is a version;
* the latest cell is the version with the greatest ``ts``.

Scan order is ``row_key, family, qualifier`` by bytes (Spark's default string order).  Row-key filters may
be applied to the raw log before visibility (every delete scope lies inside one row); column and value
filters only after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators.joins import hot_keys, lookup_join
from kiln.operators.ordering import before_each, top_n_per_group

CELL = ["row_key", "family", "qualifier"]
_SEP = "\u0000"


def scan_order() -> list[Column]:
    """Scan order: row key, family, qualifier, ascending by bytes."""
    return [F.col(c) for c in CELL]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Each change once per ``seq``."""
    return changes.dropDuplicates(["seq"])


# Parts that the changes of a large row are joined in, so that a row with very many cells is not one task's work.
ROW_PARTS = 64


def large_rows(changes: DataFrame) -> DataFrame:
    """``row_key, _hot`` of the rows that hold a thousandth of all changes or more; a thousand at most."""
    return F.broadcast(hot_keys(changes, ["row_key"]))


def _with_part(df: DataFrame, large: DataFrame, whole: Column | None = None) -> DataFrame:
    """Add ``_part``, the part of its row that each column belongs to: 0, unless the row is large.

    What concerns the ``whole`` row is repeated for every part of it.
    """
    own = F.pmod(F.xxhash64("family", "qualifier"), F.lit(ROW_PARTS)).cast("int")
    marked = df.join(large, "row_key", "left")
    if whole is None:
        return marked.withColumn("_part", F.when(F.col("_hot"), own).otherwise(0)).drop("_hot")
    every = F.sequence(F.lit(0), F.lit(ROW_PARTS - 1))
    parts = F.when(F.col("_hot"), F.when(whole, every).otherwise(F.array(own))).otherwise(F.array(F.lit(0)))
    return marked.withColumn("_part", F.explode(parts)).drop("_hot")


def delete_horizons(changes: DataFrame, large: DataFrame) -> DataFrame:
    """Per row, or part of a ``large`` one, a map from delete scope to the highest delete ``ts`` in it.

    Scope keys: ``""`` for the whole row, ``family`` for a family, ``family NUL qualifier`` for a column.
    """
    deletes = changes.filter(F.col("op") != "put")
    scope = (
        F.when(F.col("op") == "delete_row", F.lit(""))
        .when(F.col("op") == "delete_family", F.col("family"))
        .when(F.col("op") == "delete_column", F.concat(F.col("family"), F.lit(_SEP), F.col("qualifier")))
    )
    per_scope = deletes.withColumn("_scope", scope).filter(F.col("_scope").isNotNull()).groupBy("row_key", "_scope").agg(
        F.max("ts").alias("_ts"), F.first("family").alias("family"), F.first("qualifier").alias("qualifier")
    )
    placed = _with_part(per_scope, large, ~F.col("_scope").contains(_SEP))
    return placed.groupBy("row_key", "_part").agg(
        F.map_from_entries(F.collect_list(F.struct("_scope", "_ts"))).alias("_deletes")
    )


def versions(changes: DataFrame) -> DataFrame:
    """All visible versions ``(row_key, family, qualifier, ts, seq, value)``: the highest seq per equal ts.

    Puts are first collapsed to one candidate per (cell, ts) (replayed copies cannot change a maximum), with
    partial aggregation spreading a hot row over many tasks.  Visibility depends only on the cell and ts, so
    the delete horizons are joined onto the candidates afterwards.
    """
    puts = changes.filter(
        (F.col("op") == "put") & F.col("family").isNotNull() & F.col("qualifier").isNotNull()
    )
    candidates = puts.groupBy(*CELL, "ts").agg(F.max("seq").alias("seq"), F.max_by("value", "seq").alias("value"))
    large = large_rows(changes)
    joined = lookup_join(_with_part(candidates, large), delete_horizons(changes, large), ["row_key", "_part"], "left")
    m = F.col("_deletes")
    horizon = F.greatest(
        F.try_element_at(m, F.lit("")),
        F.try_element_at(m, F.col("family")),
        F.try_element_at(m, F.concat(F.col("family"), F.lit(_SEP), F.col("qualifier"))),
    )
    return joined.filter(horizon.isNull() | (F.col("ts") > horizon)).select(*CELL, "ts", "seq", "value")


def latest(changes: DataFrame) -> DataFrame:
    """The newest visible version of every cell."""
    return versions(changes).groupBy(*CELL).agg(
        F.max("ts").alias("ts"), F.max_by("seq", "ts").alias("seq"), F.max_by("value", "ts").alias("value")
    )


def history(changes: DataFrame) -> DataFrame:
    """Every version with the time span in which it held: ``valid_from`` and the exclusive ``valid_to``.

    A version ends at the next version of its cell or the next delete in its scope, whichever comes first, and has a
    NULL ``valid_to`` if neither comes.  One that is deleted at its own timestamp never held and is left out.
    """
    puts = changes.filter((F.col("op") == "put") & F.col("family").isNotNull() & F.col("qualifier").isNotNull())
    spans = puts.groupBy(*CELL, "ts").agg(F.max_by("value", "seq").alias("value"))
    for op, scope in (("delete_row", CELL[:1]), ("delete_family", CELL[:2]), ("delete_column", CELL)):
        marks = changes.filter(F.col("op") == op).select(*scope, "ts").dropna().distinct()
        rows = spans.withColumn("_put", F.lit(True)).unionByName(marks.withColumn("_put", F.lit(False)), True)
        # From the newest back, deletes first at equal timestamps: the last end before a version is its next one.
        ends = F.col("ts") if scope == CELL else F.when(~F.col("_put"), F.col("ts"))
        order = [F.col("ts").desc(), F.col("_put")]
        spans = before_each(rows, scope, order, {f"_{op}": ("last", ends)}).filter("_put").drop("_put")
    valid_to = F.least("_delete_row", "_delete_family", "_delete_column")
    held = spans.select(*CELL, F.col("ts").alias("valid_from"), valid_to.alias("valid_to"), "value")
    return held.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))


def newest_versions(vers: DataFrame, n: int, family_limits: dict[str, int] | None = None,
                    default_limit: int | None = None) -> DataFrame:
    """Each cell's newest ``min(n, family limit)`` versions with ``version`` 1 for the newest."""
    ranked = top_n_per_group(vers, CELL, [F.col("ts").desc()], n, "version")
    if family_limits is None:
        return ranked
    limit: Column = F.lit(default_limit if default_limit is not None else n)
    for fam, lim in reversed(list(family_limits.items())):
        limit = F.when(F.col("family") == fam, F.lit(lim)).otherwise(limit)
    return ranked.filter(F.col("version") <= limit)


def rows_where(cells: DataFrame, flag: Column, how: str) -> DataFrame:
    """Keep the whole rows whose cells satisfy ``flag`` for ``any`` or ``all`` of their cells."""
    agg = F.bool_or(flag) if how == "any" else F.bool_and(flag)
    keys = cells.groupBy("row_key").agg(agg.alias("_keep")).filter("_keep").select("row_key")
    return lookup_join(cells, keys, "row_key", "left_semi")


def first_rows(cells: DataFrame, n: int, after: str | None = None) -> DataFrame:
    """The first ``n`` row keys by bytes (after ``after`` when given), as a small table."""
    keys = cells.select("row_key").distinct()
    if after is not None:
        keys = keys.filter(F.col("row_key") > after)
    return keys.orderBy("row_key").limit(n)


def first_failure(cells: DataFrame, passes: Column) -> Column:
    """Scan position (as a struct) of the first cell that fails, as a scalar subquery; NULL if none fails."""
    failing = cells.filter(~F.coalesce(passes, F.lit(False)))
    return failing.select(F.min(F.struct(*scan_order()))).scalar()


def compare_flag(cells: DataFrame, target: str, op: str, comparator: str, operand=None) -> Column:
    """A compare filter as a Boolean column; NULL never passes.

    ``target`` is ``row_key``, ``family``, ``qualifier`` or ``value``.  Operators: ``<``, ``<=``, ``=``,
    ``!=``, ``>=``, ``>`` and ``no_op`` (passes nothing).  Comparators: ``binary``, ``binary_prefix``,
    ``regex``, ``substring`` (case-insensitive), ``null`` and ``bitwise_and``/``or``/``xor`` (integer mask,
    passes when the result is non-zero).
    """
    col = F.col(target)
    if op == "no_op":
        return F.lit(False)
    if comparator in ("regex", "substring") and op not in ("=", "!="):
        raise ValueError("regex and substring comparators allow only = and !=")
    if comparator == "binary":
        lhs, rhs = col, F.lit(operand)
    elif comparator == "binary_prefix":
        lhs, rhs = F.substring(col, 1, len(operand)), F.lit(operand)
    elif comparator == "regex":
        match = col.rlike(operand)
        return F.coalesce(match if op == "=" else ~match, F.lit(False))
    elif comparator == "substring":
        match = F.lower(col).contains(F.lower(F.lit(operand)))
        return F.coalesce(match if op == "=" else ~match, F.lit(False))
    elif comparator == "null":
        return col.isNull() if op == "=" else col.isNotNull()
    elif comparator.startswith("bitwise_"):
        num = F.col(target).try_cast("bigint")
        fn = {"bitwise_and": num.bitwiseAND, "bitwise_or": num.bitwiseOR, "bitwise_xor": num.bitwiseXOR}[comparator]
        return F.coalesce(fn(F.lit(int(operand))) != 0, F.lit(False))
    else:
        raise ValueError(f"unknown comparator {comparator}")
    cmp = {"<": lhs < rhs, "<=": lhs <= rhs, "=": lhs == rhs, "!=": lhs != rhs, ">=": lhs >= rhs, ">": lhs > rhs}[op]
    return F.coalesce(cmp, F.lit(False))


def filter_list(flags: Sequence[Column], mode: str) -> Column:
    """Combine filter flags as ``all`` (AND) or ``one`` (OR)."""
    out = flags[0]
    for f in flags[1:]:
        out = (out & f) if mode == "all" else (out | f)
    return out


def dump_line(cells: DataFrame) -> Column:
    """A cell as one text line: key, a tab, then column, timestamp and value; a NULL value is empty."""
    return F.concat(
        F.col("row_key"), F.lit("\tcolumn="), F.col("family"), F.lit(":"), F.col("qualifier"),
        F.lit(", timestamp="), F.col("ts").cast("string"), F.lit(", value="), F.coalesce("value", F.lit("")),
    )


def increments(changes: DataFrame, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """Counter totals: put values of the counter columns read as signed 64-bit deltas and summed."""
    from kiln.functions.text import strict_long

    counted = (F.col("op") == "put") & (F.col("family") == family) & F.col("qualifier").isin(*qualifiers)
    # Rows of one seq are copies, so the few that count can be chosen first.
    puts = distinct_changes(changes.filter(counted))
    deltas = puts.withColumn("_delta", strict_long(F.col("value"))).filter(F.col("_delta").isNotNull())
    return deltas.groupBy(*CELL).agg(F.sum("_delta").alias("counter"))


def diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cells only in ``left``, only in ``right``, or in both with different values (NULL-safe)."""
    l = left.select(*CELL, F.col("value").alias("left_value"), F.lit(True).alias("_l"))
    r = right.select(*CELL, F.col("value").alias("right_value"), F.lit(True).alias("_r"))
    j = l.join(r, CELL, "full")
    change = (
        F.when(F.col("_r").isNull(), F.lit("only_left"))
        .when(F.col("_l").isNull(), F.lit("only_right"))
        .when(~F.col("left_value").eqNullSafe(F.col("right_value")), F.lit("changed"))
    )
    return j.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        *CELL, "change", "left_value", "right_value"
    )


def to_cells(wide: DataFrame, key: str, family: str, columns: Sequence[str], ts: int) -> DataFrame:
    """Unpivot a wide table into put cells (NULL values give no cell); values become text."""
    long = wide.select(
        F.col(key).alias("row_key"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_kv"),
    )
    return long.select(
        "row_key", F.lit(family).alias("family"), F.col("_kv.qualifier").alias("qualifier"),
        F.lit(ts).cast("bigint").alias("ts"), F.col("_kv.value").alias("value"),
    ).filter(F.col("value").isNotNull() & F.col("row_key").isNotNull())


def to_wide(cells: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One record per row key with the listed cells as columns (name -> (family, qualifier))."""
    name: Column = F.lit(None).cast("string")
    for out, (fam, qual) in reversed(list(columns.items())):
        name = F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.lit(out)).otherwise(name)
    tagged = cells.withColumn("_name", name).filter(F.col("_name").isNotNull())
    return tagged.groupBy("row_key").pivot("_name", list(columns)).agg(F.first("value"))


CHANGE_COLUMNS = ["row_key", "family", "qualifier", "ts", "seq", "op", "value"]


def cells_put(log: DataFrame, puts: DataFrame, next_seq: Column | int | None = None) -> DataFrame:
    """Append cell writes ``(row_key, family, qualifier, value[, ts])`` to the log as puts.

    A missing ``ts`` is the current time in milliseconds.  New ``seq`` numbers are unique and above the
    log's highest (a scalar subquery): the highest plus one plus a per-row increasing id, so later rows of the
    batch get larger numbers without any ordered pass.
    """
    start = next_seq if next_seq is not None else _max_seq(log)
    ts = F.col("ts") if "ts" in puts.columns else F.unix_millis(F.current_timestamp())
    rows = puts.select(
        "row_key", "family", "qualifier", ts.cast("bigint").alias("ts"),
        (F.lit(start) + 1 + F.monotonically_increasing_id()).cast("bigint").alias("seq"),
        F.lit("put").alias("op"), F.col("value").cast("string").alias("value"),
    )
    return log.select(*CHANGE_COLUMNS).unionByName(rows)


def _max_seq(log: DataFrame) -> Column:
    return log.select(F.coalesce(F.max("seq"), F.lit(0))).scalar()


def cells_delete(log: DataFrame, targets: DataFrame, ts: int | None = None) -> DataFrame:
    """Append deletes for ``targets`` rows ``(row_key[, family[, qualifier]])``: a column, family or whole row.

    The scope follows the non-NULL columns given; the delete ``ts`` defaults to now, hiding every version at
    or below it.
    """
    fam = F.col("family") if "family" in targets.columns else F.lit(None).cast("string")
    qual = F.col("qualifier") if "qualifier" in targets.columns else F.lit(None).cast("string")
    op = F.when(qual.isNotNull(), "delete_column").when(fam.isNotNull(), "delete_family").otherwise("delete_row")
    stamp = F.lit(ts) if ts is not None else F.unix_millis(F.current_timestamp())
    rows = targets.select(
        "row_key", fam.alias("family"), F.when(fam.isNotNull(), qual).alias("qualifier"),
        stamp.cast("bigint").alias("ts"),
        (F.lit(_max_seq(log)) + 1 + F.monotonically_increasing_id()).cast("bigint").alias("seq"),
        op.alias("op"), F.lit(None).cast("string").alias("value"),
    )
    return log.select(*CHANGE_COLUMNS).unionByName(rows)


def drop_family(log: DataFrame, family: str) -> DataFrame:
    """Remove a column family from the whole table (a schema change, not a delete marker)."""
    return log.filter(F.col("family").isNull() | (F.col("family") != family))


def cells_copy(log: DataFrame, path: str) -> DataFrame:
    """Copy the change log with its full history to ``path`` and return the copy."""
    log.write.mode("errorifexists").parquet(path)
    return log.sparkSession.read.parquet(path)


def append_changes(store: str, batch: DataFrame) -> DataFrame:
    """Append a batch of changes to the stored log at ``store`` without rewriting stored files; returns the log."""
    batch.select(*CHANGE_COLUMNS).write.mode("append").parquet(store)
    return batch.sparkSession.read.parquet(store)


def latest_as_of(changes: DataFrame, as_of: int) -> DataFrame:
    """The newest visible version of every cell as of a past timestamp: later puts and deletes do not count."""
    return latest(changes.filter(F.col("ts") <= as_of))


def get_rows(changes: DataFrame, keys: Sequence[str] | DataFrame, family: str | None = None,
             qualifier: str | None = None, ts: int | None = None) -> DataFrame:
    """Cells of the given row keys, narrowed to a family, a column, or one exact version timestamp.

    ``keys`` is a short list, or a table of any size with a ``row_key`` column.  They are applied to the raw log (every delete scope lies within a row); the column narrowing only
    after visibility.  Without ``ts`` the latest cells are returned, with it the version at that timestamp.
    """
    if isinstance(keys, DataFrame):
        scoped = lookup_join(changes, keys.select("row_key").distinct(), "row_key", "left_semi")
    else:
        scoped = changes.filter(F.col("row_key").isin(*keys))
    cells = versions(scoped).filter(F.col("ts") == ts) if ts is not None else latest(scoped)
    if family is not None:
        cells = cells.filter(F.col("family") == family)
    if qualifier is not None:
        cells = cells.filter(F.col("qualifier") == qualifier)
    return cells


def get_batch(changes: DataFrame, requests: DataFrame) -> DataFrame:
    """Latest cells for a table of get requests of any size, one row per request and cell found.

    ``requests`` is ``(request, scope, row_key, family, qualifier)``; ``scope`` is ``row``, ``family`` or ``column``.  A
    request that lacks a name its scope needs finds nothing.
    """
    found_cells = get_rows(changes, requests).checkpoint()
    large = large_rows(found_cells)
    cells = _with_part(found_cells, large)
    found = []
    for scope, names in (("row", CELL[:1]), ("family", CELL[:2]), ("column", CELL)):
        # Requests for more than one column of a large row are repeated for each of its parts.
        placed = _with_part(requests.filter(F.col("scope") == scope), large, F.lit(scope != "column"))
        wanted = placed.select("request", *names, "_part")
        found.append(cells.join(wanted, [*names, "_part"]).select("request", *CELL, "ts", "value"))
    return found[0].unionAll(found[1]).unionAll(found[2])


def scan_range(changes: DataFrame, start: str | None, stop: str | None, limit: int | None = None) -> DataFrame:
    """Latest cells of row keys in ``[start, stop)`` (open ends allowed); ``limit`` counts rows, not cells."""
    scoped = changes
    if start is not None:
        scoped = scoped.filter(F.col("row_key") >= start)
    if stop is not None:
        scoped = scoped.filter(F.col("row_key") < stop)
    cells = latest(scoped)
    if limit is None:
        return cells
    return cells.join(F.broadcast(first_rows(cells, limit)), "row_key", "left_semi")


def page_after(changes: DataFrame, after_key: str, size: int) -> DataFrame:
    """Latest cells of the ``size`` row keys that follow ``after_key``."""
    cells = latest(changes.filter(F.col("row_key") > after_key))
    return cells.join(F.broadcast(first_rows(cells, size, after_key)), "row_key", "left_semi")


def where_column(cells: DataFrame, family: str, qualifier: str, test: Column, if_missing: bool = False,
                 exclude: bool = True) -> DataFrame:
    """Whole rows kept by one column's value; rows without the column pass only if ``if_missing``."""
    tested = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    verdict = cells.filter(tested).select("row_key", F.coalesce(test, F.lit(False)).alias("_pass"))
    if if_missing:
        failing = verdict.filter(~F.col("_pass")).select("row_key").distinct()
        kept = lookup_join(cells, failing, "row_key", "left_anti")
    else:
        passing = verdict.filter(F.col("_pass")).select("row_key").distinct()
        kept = lookup_join(cells, passing, "row_key", "left_semi")
    return kept.filter(~tested) if exclude else kept


def first_per_row(cells: DataFrame) -> DataFrame:
    """The first cell of each row in scan order (partial aggregation, no per-row buffering)."""
    first = cells.groupBy("row_key").agg(F.min(F.struct("family", "qualifier", "ts", "value")).alias("_c"))
    return first.select("row_key", "_c.family", "_c.qualifier", "_c.ts", "_c.value")


def skip_rows(cells: DataFrame, passes: Column) -> DataFrame:
    """Rows all of whose cells pass (a NULL test fails)."""
    return rows_where(cells, F.coalesce(passes, F.lit(False)), "all")


def while_match(cells: DataFrame, passes: Column) -> DataFrame:
    """Cells in scan order before the first failing one (all cells when none fails)."""
    stop = first_failure(cells, passes)
    return cells.filter(stop.isNull() | (F.struct(*scan_order()) < stop))


def dependent_versions(vers: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Versions sharing (row, ts) with a version of the reference column, the reference included."""
    stamps = vers.filter((F.col("family") == family) & (F.col("qualifier") == qualifier)).select("row_key", "ts").distinct()
    return vers.join(stamps, ["row_key", "ts"], "left_semi")


def at_timestamps(vers: DataFrame, stamps: Column) -> DataFrame:
    """Versions whose ``ts`` satisfies ``stamps`` (an ``isin`` list or any predicate on ``ts``)."""
    return vers.filter(stamps)
