"""Physical plans have the intended shape: pushed filters, pruned columns, join strategies, no stray Python."""

import uuid

import pytest
from pyspark.sql import functions as F

from kiln.operators import warehouse as wh
from kiln.plans import cells, joins, traffic, usage
from kiln.session import load_table, scratch_path


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_key_filter_reaches_the_scan(spark, sf_small):
    plan = plan_of(cells.cells_get(spark, sf_small))
    assert "PushedFilters: [" in plan and "In(row_key" in plan
    assert "ReadSchema: struct<row_key:string,family:string,qualifier:string,ts:bigint,seq:bigint,op:string,value:string>" in plan


def test_projection_reads_only_needed_columns(spark, sf_small):
    plan = plan_of(usage.distinct_devices_per_package(spark, sf_small))
    assert "ReadSchema: struct<aid:string,pkgname:string>" in plan


def test_map_side_join_broadcasts(spark, sf_small):
    from kiln.operators.joins import broadcast_lookup_join

    facts, products = joins.facts_and_products(load_table(spark, sf_small, "join_files"))
    plan = plan_of(broadcast_lookup_join(facts, joins.latest_products(products), "pid"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_reduce_side_join_shuffles_and_bypasses_nulls(spark, sf_small):
    from kiln.operators.joins import shuffle_lookup_join

    facts, products = joins.facts_and_products(load_table(spark, sf_small, "join_files"))
    plan = plan_of(shuffle_lookup_join(facts, joins.latest_products(products), "pid", default=""))
    assert "SortMergeJoin" in plan and "Union" in plan


def test_partition_filters_prune_days(spark, sf_small):
    db = f"plans_{uuid.uuid4().hex[:8]}"
    wh.create_database(spark, db, scratch_path(spark, "db"))
    table = f"{db}.usage"
    wh.create_partitioned_table(spark, table, usage.USAGE_SCHEMA, ["gp"])
    wh.insert_dynamic_partitions(load_table(spark, sf_small, "app_usage"), table)
    plan = plan_of(spark.table(table).filter(F.col("gp") == "20260605").groupBy("pkgname").count())
    assert "PartitionFilters: [isnotnull(gp" in plan and "(gp#" in plan


def test_distinct_count_splits_the_dominant_key(spark, sf_small):
    plan = plan_of(usage.distinct_devices_per_package(spark, sf_small))
    # Grouped by (pkgname, aid) before the final count, so one package does not land in one task whole.
    assert "keys=[pkgname" in plan and "aid" in plan and plan.count("HashAggregate") >= 3


@pytest.mark.parametrize(
    "job",
    [traffic.decode_status_codes, cells.cells_latest, usage.usage_salted_totals, joins.null_bypass_join],
)
def test_no_python_in_builtin_jobs(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in plan
