"""Rows that hold separators, unknown codes, late redeliveries, half-written batches and hot rows."""

import os

import pytest

from kiln.functions.text import strict_long
from kiln.operators import cells as C
from kiln.operators.joins import decode_values
from kiln.operators.layout import resize_output
from kiln.plans.files import word_count_job
from kiln.plans.joins import map_side_join, reduce_side_join
from kiln.plans.transfers import array_transform_fold
from kiln.sources.nested import load_nested


def test_product_names_with_tabs_and_null_text(spark, tmp_path):
    lines = [("order1", 1, "1\t01\t5"), ("order1", 2, "2\t02\t6"), ("pd_a", 1, "01\tred\tpen"), ("pd_a", 2, "02\tnull")]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{tmp_path}/join_files.parquet")
    assert sorted(r.pname for r in reduce_side_join(spark, str(tmp_path)).collect()) == ["null", "red\tpen"]
    assert {r.id: r.pname for r in map_side_join(spark, str(tmp_path)).collect()} == {1: "red\tpen", 2: "null"}
    assert map_side_join(spark, str(tmp_path)).dtypes == [("id", "bigint"), ("pname", "string"), ("amount", "int")]


def test_unknown_code_fails_without_its_column(spark):
    df = decode_values(spark.createDataFrame([("a", 1), ("?", 2)], "code string, n int"), "code", {"a": "A"}, "name")
    with pytest.raises(Exception, match="unknown code: ?"):
        df.select("n").collect()


def test_word_count_keeps_line_separator_characters(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.txt").write_text("x y b\tc b\tc\r\n\n", encoding="utf-8")
    got = {r.word: r["count"] for r in word_count_job(spark, str(folder), f"{tmp_path}/out").collect()}
    assert got["x y"] == 1 and got["b\tc"] == 2


def test_strict_long_refuses_a_line_feed(spark):
    df = spark.createDataFrame([("5",), ("5\n",), ("-7",)], "v string").select(strict_long("v").alias("n"))
    assert [r.n for r in df.collect()] == [5, None, -7]


def test_repeated_negative_transfer_keeps_its_order(spark, tmp_path):
    import datetime as dt

    t = [dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 2)]
    rows = [(1, "a", "b", 10, t[0]), (2, "a", "b", -5, t[1]), (2, "a", "b", -5, t[1])]
    schema = "transfer_id long, src string, dst string, amount long, ts timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/fund_transfers.parquet")
    row = array_transform_fold(spark, str(tmp_path)).first()
    assert row.scan_left == [0, -10, -5, 0]


def test_resized_output_has_no_empty_part(spark):
    for rows, parts in ((20, 10), (16, 1), (200, 7)):
        df = resize_output(spark.range(rows).repartition(parts), 16)
        sizes = df.rdd.glom().map(len).collect()
        assert len(sizes) == 16 and min(sizes) >= rows // 16 and sum(sizes) == rows


def test_nested_line_with_extra_separators(spark):
    # Made-up people.
    lines = ["Lee, Ann,f,k:3_k:x_m,st_ct", "Bo,a_b,k:3,st_ct", "Al"]
    rows = load_nested(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert rows[1].friends == ["a", "b"] and rows[1].children == {"k": 3} and rows[1].address.city == "ct"
    assert rows[0].name == "Lee" and rows[2].friends == [] and rows[2].address.street is None


def test_cells_of_one_row_are_joined_in_parts(spark):
    changes = [
        ("id1", "f", f"q{i}", 10 + i % 3, i, "put", "v") for i in range(200)
    ] + [("id1", "f", "q1", 50, 900, "delete_column", None), ("id1", "g", None, 50, 901, "delete_family", None),
         ("id1", None, None, 10, 902, "delete_row", None), ("id1", "g", "x", 49, 903, "put", "v")]
    schema = "row_key string, family string, qualifier string, ts long, seq long, op string, value string"
    latest = C.latest(spark.createDataFrame(changes, schema))
    want = {f"q{i}" for i in range(200) if i % 3 and i != 1}
    assert {r.qualifier for r in latest.collect()} == want
    # Only the deletes of a large row are repeated for its parts: with many rows, those of ordinary ones stay single.
    others = [(f"r{i}", None, None, 5, 1000 + i, "delete_row", None) for i in range(3000)]
    log = spark.createDataFrame(changes + others, schema)
    parts = {r.row_key: r["count"] for r in C.delete_horizons(log, C.large_rows(log)).groupBy("row_key").count().collect()}
    assert parts.pop("id1") == C.ROW_PARTS and set(parts.values()) == {1}
    assert {r.qualifier for r in C.latest(log).collect()} == want
