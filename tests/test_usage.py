import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kiln.operators.layout import partition_by_ranges
from kiln.operators.ranges import balanced_splits
from kiln.plans import usage
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize(
    "job,sql",
    [
        (usage.distinct_devices_per_package, usage.DISTINCT_DEVICES_SQL),
        (usage.usage_window_columns, usage.USAGE_WINDOW_COLUMNS_SQL),
        (usage.usage_top_packages, usage.USAGE_TOP_PACKAGES_SQL),
        (usage.classify_usage, usage.CLASSIFY_USAGE_SQL),
        (usage.normalize_package_names, usage.NORMALIZE_PACKAGE_NAMES_SQL),
        (usage.usage_grouping_sets, usage.USAGE_GROUPING_SETS_SQL),
        (usage.usage_salted_totals, usage.USAGE_SALTED_TOTALS_SQL),
        (usage.usage_bucket_sample, usage.USAGE_BUCKET_SAMPLE_SQL),
        (usage.usage_export_text, usage.USAGE_EXPORT_TEXT_SQL),
        (usage.usage_multi_export, usage.USAGE_MULTI_EXPORT_SQL),
        (usage.orc_round_trip, usage.USAGE_ROWS_SQL),
        (usage.usage_partition_load, usage.USAGE_ROWS_SQL),
        (usage.usage_daily_report, usage.USAGE_DAILY_REPORT_SQL),
        (usage.usage_retention, usage.USAGE_RETENTION_SQL),
        (usage.usage_growth, usage.USAGE_GROWTH_SQL),
        (usage.usage_static_insert, usage.USAGE_STATIC_INSERT_SQL),
    ],
)
def test_usage_jobs_match_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


def test_to_json_documents_parse_back(spark, folder):
    rows = usage.to_json_documents(spark, folder).collect()
    want = duck(folder).sql("SELECT aid, pkgname, uptime, country, gp FROM app_usage").fetchall()
    got = sorted((json.dumps(json.loads(r.doc), sort_keys=True) for r in rows))
    names = ["aid", "pkgname", "uptime", "country", "gp"]
    expected = sorted(json.dumps({k: v for k, v in zip(names, w) if v is not None}, sort_keys=True) for w in want)
    assert got == expected


def test_bucket_samples_partition_the_input(spark, sf_small):
    from kiln.operators.layout import bucket_sample
    from kiln.session import load_table

    df = load_table(spark, sf_small, "app_usage")
    sizes = [bucket_sample(df, "aid", x, 4).count() for x in range(1, 5)]
    assert sum(sizes) == df.count()


def test_partition_overwrite_keeps_absent_partitions(spark):
    import uuid

    from kiln.operators import warehouse as wh
    from kiln.session import scratch_path

    db = f"t_{uuid.uuid4().hex[:8]}"
    wh.create_database(spark, db, scratch_path(spark, "db"))
    table = f"{db}.t"
    wh.create_partitioned_table(spark, table, "v INT, gp STRING", ["gp"])
    wh.insert_dynamic_partitions(spark.createDataFrame([(1, "a"), (2, "b")], "v int, gp string"), table)
    wh.insert_dynamic_partitions(spark.createDataFrame([(3, "b")], "v int, gp string"), table)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(1, "a"), (3, "b")]
    assert spark.catalog.tableExists(table)
    assert any(t.name == "t" for t in spark.catalog.listTables(db))
    spark.sql(f"DESCRIBE TABLE {table}").collect()


def test_dropping_external_table_keeps_files(spark):
    import os
    import uuid

    from kiln.operators import warehouse as wh
    from kiln.session import local_path, scratch_path

    db = f"t_{uuid.uuid4().hex[:8]}"
    wh.create_database(spark, db, scratch_path(spark, "db"))
    location = scratch_path(spark, "external")
    wh.save_table(spark.createDataFrame([(1,)], "v int"), f"{db}.ext", location=location)
    spark.sql(f"DROP TABLE {db}.ext")
    assert spark.read.parquet(location).count() == 1
    assert os.path.isdir(local_path(location))


def test_sorted_layouts_keep_all_rows_in_order(spark, folder):
    table = usage.usage_sorted_layouts(spark, folder).toPandas()
    want = duck(folder).sql("SELECT count(*) FROM app_usage").fetchall()[0][0]
    for layout, rows in table.groupby("layout"):
        assert len(rows) == want
        for _, one in rows.sort_values("pos").groupby("file"):
            assert one.pos.tolist() == list(range(1, len(one) + 1))
            if layout == "sorted":
                assert one.uptime.fillna(float("-inf")).is_monotonic_decreasing
            else:
                assert one.aid.is_monotonic_increasing
    assert table[table.layout == "clustered"].groupby("aid").file.nunique().max() == 1
    assert table.file.between(0, 7).all()


def test_bulk_load_in_balanced_ranges(spark, folder):
    rows = [tuple(r) for r in usage.usage_bulk_load(spark, folder).collect()]
    want = {}
    for aid, pkg, uptime, gp in duck(folder).sql("SELECT aid, pkgname, uptime, gp FROM app_usage").fetchall():
        try:
            day = dt.datetime.strptime(gp or "", "%Y%m%d").replace(tzinfo=dt.timezone.utc)
        except ValueError:
            continue
        if uptime is not None and len(gp) == 8:
            key = (aid, "cf", pkg, int(day.timestamp() * 1000))
            want[key] = max(want.get(key, uptime), uptime)
    assert {r[2:6]: r[6] for r in rows} == {k: str(v) for k, v in want.items()} and len(rows) == len(want)
    ranges = {}
    for r in sorted(rows):
        ranges.setdefault(r[0], []).append(r)
    largest = max(Counter(r[2] for r in rows).values())
    for own in ranges.values():
        assert [r[1] for r in own] == list(range(1, len(own) + 1)) and len(own) <= 2 * len(rows) / 8 + largest
    ordered = [(r[2].encode(), r[4].encode(), -r[5]) for own in ranges.values() for r in own]
    assert ordered == sorted(ordered) and len(ranges) == 8
    keys = [{r[2] for r in own} for own in ranges.values()]
    assert not any(a & b for a, b in zip(keys, keys[1:]))


def test_splits_of_long_shared_prefixes(spark):
    # Keys that differ at the end only; one holds a third of all rows.
    name = F.concat(F.lit("the/same/long/beginning/"), F.lpad((F.col("id") * 7919 % 50_000).cast("string"), 6, "0"))
    df = spark.range(60_000, numPartitions=40).select(F.when(F.col("id") % 3 == 0, "the/same/long/hot").otherwise(name).alias("k"))
    splits = balanced_splits(df, "k", 10, size=200)
    sizes = Counter(r.range_no for r in partition_by_ranges(df, "k", splits).collect())
    assert splits == sorted(set(splits))
    assert sorted(sizes.values())[-1] <= 60_000 / 10 * 1.2 + 20_000 and sorted(sizes.values())[-2] <= 60_000 / 10 * 1.2
    assert balanced_splits(df.limit(0), "k", 4) == []
