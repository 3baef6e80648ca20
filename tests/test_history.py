"""Scans that cut large keys into parts: statements and running values before each row."""

import os

import pytest
from pyspark.sql import functions as F

from kiln.operators.ordering import before_each
from kiln.plans import transfers
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_account_statement_matches_sql(spark, data_root, name):
    folder = os.path.join(data_root, name)
    assert_same(transfers.account_statement(spark, folder), duck(folder), transfers.ACCOUNT_STATEMENT_SQL)


def test_scan_carries_values_over_parts(spark):
    # One key holds nearly all rows, so the sort cuts it into several parts.
    rows = spark.range(4000).select(
        F.when(F.col("id") % 100 == 0, None).otherwise(F.lit("hot")).alias("k"), "id",
        F.when(F.col("id") % 700 == 1, F.col("id")).alias("mark"),
    )
    values = {"total": ("sum", F.col("id")), "seen": ("last", F.col("mark"))}
    total, seen = {None: 0, "hot": 0}, {None: None, "hot": None}
    for row in before_each(rows, ["k"], [F.col("id")], values).orderBy("id").collect():
        assert (row.total, row.seen) == (total[row.k], seen[row.k])
        total[row.k] += row.id
        seen[row.k] = row.mark if row.mark is not None else seen[row.k]
