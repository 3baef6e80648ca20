"""Fund transfer jobs: totals, closing balances, per-account list transforms and Avro schema evolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.arrays import consecutive_pairs, fold_left, fold_right, sliding
from kiln.operators.aggregates import apply_transfers as balances, global_totals as totals
from kiln.operators.ordering import before_each
from kiln.session import load_table, scratch_path
from kiln.sources.formats import avro_field, evolved_reader_schema, read_avro, write_avro


def _transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "fund_transfers")


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table row count, amount sum and largest amount."""
    return totals(_transfers(spark, data_dir), "amount")


def apply_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing balance of every account after applying each distinct transfer once from zero."""
    applied = (
        _transfers(spark, data_dir)
        .dropDuplicates(["transfer_id"])
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("amount").isNotNull())
    )
    return balances(applied)


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every debit and credit of every account in order, with its position and the balance after it."""
    once = _transfers(spark, data_dir).dropDuplicates(["transfer_id"]).filter(F.col("dst").isNotNull())
    sides = F.array(
        F.struct(F.col("src").alias("account"), F.lit(0).alias("side"), (-F.col("amount")).alias("change")),
        F.struct(F.col("dst").alias("account"), F.lit(1).alias("side"), F.col("amount").alias("change")),
    )
    entries = once.select("transfer_id", "ts", F.inline(sides))
    order = [F.col("ts"), F.col("transfer_id"), F.col("side")]
    before = before_each(entries, ["account"], order, {"n": ("sum", F.lit(1)), "held": ("sum", F.col("change"))})
    return before.select(
        "account", (F.col("n") + 1).alias("pos"), "transfer_id", "ts", "change",
        (F.col("held") + F.col("change")).alias("balance"),
    )


def _amount_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source account, amounts ordered by (ts, transfer_id), with the running sum of each prefix."""
    t = _transfers(spark, data_dir).filter(F.col("amount").isNotNull())
    w = Window.partitionBy("src").orderBy("ts", "transfer_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = t.withColumns({"_run": F.sum("amount").over(w), "_n": F.row_number().over(w)})
    grouped = t.groupBy("src").agg(F.array_sort(F.collect_list(F.struct("_n", "_run", "amount"))).alias("_rows"))
    return grouped.select(
        "src",
        F.transform("_rows", lambda r: r["amount"]).alias("amounts"),
        F.transform("_rows", lambda r: r["_run"]).alias("_running"),
    )


def _minus(a, b):
    return a - b


def array_transform_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source account: the ordered amounts mapped, filtered, folded both ways and scanned."""
    lists = _amount_lists(spark, data_dir)
    zero = F.lit(0).cast("bigint")
    return lists.select(
        "src",
        "amounts",
        F.transform("amounts", lambda x: x * 2).alias("doubled"),
        F.filter("amounts", lambda x: x != 0).alias("nonzero"),
        fold_left("amounts", zero, _minus).alias("fold_left"),
        fold_right("amounts", zero, _minus).alias("fold_right"),
        # With f(a, b) = a - b every intermediate value is zero minus a prefix sum.
        F.concat(F.array(zero), F.transform("_running", lambda r: zero - r)).alias("scan_left"),
    )


def array_zip_slide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source account: consecutive amount pairs and overlapping windows of three, step two."""
    lists = _amount_lists(spark, data_dir)
    return lists.select(
        "src", consecutive_pairs("amounts").alias("pairs"), sliding("amounts", 3, 2).alias("windows")
    )


def avro_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers written as Avro and read back with a newer schema adding ``currency`` (default CNY)."""
    transfers = _transfers(spark, data_dir)
    path = scratch_path(spark, "avro")
    write_avro(transfers, path)
    reader = evolved_reader_schema(transfers, [avro_field("currency", transfers.schema["src"].dataType, False, "CNY", True)])
    return read_avro(spark, path, reader).select("transfer_id", "src", "dst", "amount", "ts", "currency")


GLOBAL_TOTALS_SQL = """
SELECT count(*) AS rows, CAST(sum(amount) AS BIGINT) AS amount_sum, max(amount) AS amount_max FROM fund_transfers
"""

APPLY_TRANSFERS_SQL = """
WITH t AS (SELECT DISTINCT ON (transfer_id) * FROM fund_transfers),
ok AS (SELECT * FROM t WHERE src IS NOT NULL AND dst IS NOT NULL AND amount IS NOT NULL),
legs AS (SELECT src AS account, -amount AS delta FROM ok UNION ALL SELECT dst, amount FROM ok)
SELECT account, CAST(sum(delta) AS BIGINT) AS balance FROM legs GROUP BY account
"""

ACCOUNT_STATEMENT_SQL = """
WITH t AS (SELECT DISTINCT ON (transfer_id) * FROM fund_transfers WHERE dst IS NOT NULL),
legs AS (SELECT src AS account, 0 AS side, transfer_id, ts, -amount AS change FROM t
         UNION ALL SELECT dst, 1, transfer_id, ts, amount FROM t)
SELECT account, row_number() OVER w AS pos, transfer_id, ts, change, CAST(sum(change) OVER w AS BIGINT) AS balance
FROM legs WINDOW w AS (PARTITION BY account ORDER BY ts, transfer_id, side ROWS UNBOUNDED PRECEDING)
"""

AMOUNT_LISTS_CTE = """
l AS (SELECT src, list(amount ORDER BY ts, transfer_id) AS amounts FROM fund_transfers WHERE amount IS NOT NULL GROUP BY src)
"""

ARRAY_TRANSFORM_FOLD_SQL = "WITH " + AMOUNT_LISTS_CTE + """
SELECT src, amounts,
  list_transform(amounts, lambda x: x * 2) AS doubled,
  list_filter(amounts, lambda x: x <> 0) AS nonzero,
  CAST(-list_sum(amounts) AS BIGINT) AS fold_left,
  CAST(list_reduce(list_reverse(list_append(amounts, 0)), lambda acc, x: x - acc) AS BIGINT) AS fold_right,
  list_transform(range(0, len(amounts) + 1), lambda i: CAST(-coalesce(list_sum(amounts[1:i]), 0) AS BIGINT)) AS scan_left
FROM l
"""

ARRAY_ZIP_SLIDE_SQL = "WITH " + AMOUNT_LISTS_CTE + """
SELECT src,
  list_transform(range(1, len(amounts)), lambda i: struct_pack(a := amounts[i], b := amounts[i + 1])) AS pairs,
  list_transform(range(1, len(amounts) + 1, 2), lambda s: amounts[s:s + 2]) AS windows
FROM l
"""

AVRO_SCHEMA_EVOLUTION_SQL = "SELECT transfer_id, src, dst, amount, ts, 'CNY' AS currency FROM fund_transfers"
