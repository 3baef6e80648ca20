import os

import pytest
from pyspark.sql import functions as F

from kiln.plans import bundles, files, topics, transfers
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize(
    "job,sql",
    [
        (files.char_frequencies, files.CHAR_FREQUENCIES_SQL),
        (files.needle_token_groups, files.NEEDLE_TOKEN_GROUPS_SQL),
        (files.pack_small_files, files.PACK_SMALL_FILES_SQL),
        (transfers.global_totals, transfers.GLOBAL_TOTALS_SQL),
        (transfers.apply_transfers, transfers.APPLY_TRANSFERS_SQL),
        (transfers.array_transform_fold, transfers.ARRAY_TRANSFORM_FOLD_SQL),
        (transfers.array_zip_slide, transfers.ARRAY_ZIP_SLIDE_SQL),
        (transfers.avro_schema_evolution, transfers.AVRO_SCHEMA_EVOLUTION_SQL),
        (topics.consumer_next_offsets, topics.CONSUMER_NEXT_OFFSETS_SQL),
        (topics.latest_value_per_key, topics.LATEST_VALUE_PER_KEY_SQL),
        (topics.stamp_records, topics.STAMP_RECORDS_SQL),
        (bundles.bundle_prices, bundles.BUNDLE_PRICES_SQL),
    ],
)
def test_jobs_match_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


def test_word_count_job_reads_a_folder(spark, tmp_path):
    from kiln.session import scratch_path

    # Small invented files covering CRLF, CR, blank lines, double and trailing spaces and an empty file.
    (tmp_path / "a.txt").write_bytes("hello world\r\none world  one dream\n".encode())
    (tmp_path / "b.txt").write_bytes("hello one\r \rWord word\ttab ".encode())
    (tmp_path / "empty.txt").write_bytes(b"")
    got = {r.word: r["count"] for r in files.word_count_job(spark, str(tmp_path), scratch_path(spark, "wc")).collect()}
    assert got == {"hello": 2, "world": 2, "one": 3, "dream": 1, "": 1, "Word": 1, "word\ttab": 1}


def test_balances_sum_to_zero(spark, sf_small):
    assert transfers.apply_transfers(spark, sf_small).agg({"balance": "sum"}).first()[0] == 0


def test_bundle_rollup_with_cycle(spark):
    from kiln.operators.trees import bundle_rollup

    # Invented forest: the example bundle (discount 10) of a 40 item and an inner bundle (discount 20)
    # of 30 and 80, a dangling parent, and a two-node cycle with a child under it.
    rows = [(1, None, 0, 10), (2, 1, 40, 0), (3, 1, None, 20), (4, 3, 30, 0), (5, 3, 80, 0),
            (6, 99, 7, 1), (7, 8, 5, 0), (8, 7, 5, 0), (9, 7, 3, 0)]
    df = spark.createDataFrame(rows, "id long, parent_id long, price long, discount long")
    got = {r.id: r.cost for r in bundle_rollup(df).collect()}
    assert got == {1: 120, 2: 40, 3: 90, 4: 30, 5: 80, 6: 6, 7: None, 8: None, 9: None}


def test_deep_chain_keeps_one_row_per_node(spark):
    from kiln.operators.trees import subtree_sums

    n = 100_000
    chain = spark.range(n).select("id", F.when(F.col("id") > 0, F.col("id") - 1).alias("parent_id"), F.lit(1).alias("v"))
    found = subtree_sums(chain, "v")
    assert found.count() == n and found.filter(F.col("total") != n - F.col("id")).count() == 0


@pytest.mark.parametrize(
    "name",
    ["traffic_quarantine", "consumer_lag", "usage_rollup", "cells_copy"],
)
def test_added_queries(spark, folder, name):
    from kiln.plans import cells, topics, traffic, usage

    jobs = {
        "traffic_quarantine": (traffic.traffic_quarantine, traffic.TRAFFIC_QUARANTINE_SQL),
        "consumer_lag": (topics.consumer_lag, topics.CONSUMER_LAG_SQL),
        "usage_rollup": (usage.usage_rollup, usage.USAGE_ROLLUP_SQL),
        "cells_copy": (cells.cells_copy, cells.CELLS_COPY_SQL),
    }
    job, sql = jobs[name]
    assert_same(job(spark, folder), duck(folder), sql)
