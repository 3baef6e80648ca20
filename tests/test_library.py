"""Small exact cases for the general operators, with inputs built here."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from kiln.functions import arrays, columns, text
from kiln.operators import aggregates, cells, documents, joins, layout, ordering, relational, search


def test_java_split_edge_cases(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("  ",), (" a",)], "s string")
    got = [r.t for r in df.select(text.split_keep_inner("s", " ").alias("t")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a"]]


def test_word_count_example(spark):
    df = spark.createDataFrame([("hello world",), ("one world one dream",), ("hello one",)], "line string")
    got = {r.word: r["count"] for r in aggregates.word_count(df).collect()}
    assert got == {"hello": 2, "world": 2, "one": 3, "dream": 1}


def test_char_count_example(spark):
    df = spark.createDataFrame([("AAAAAAAAAAAAAAABBBBBBBBBCCCCCCCCCCDDDDDDDD",)], "line string")
    got = {r.ch: r.n for r in aggregates.char_count(df).collect()}
    assert got == {"A": 15, "B": 9, "C": 10, "D": 8}


def test_folds_and_scans(spark):
    df = spark.createDataFrame([([1, 2, 3, 4],)], "xs array<bigint>")
    z = F.lit(5).cast("bigint")
    sub = lambda a, b: a - b  # made-up operator of the worked example
    row = df.select(
        arrays.fold_left("xs", z, sub).alias("fl"),
        arrays.fold_right("xs", z, sub).alias("fr"),
        arrays.scan_left("xs", z, sub).alias("sl"),
        arrays.sliding(F.sequence(F.lit(1), F.lit(8)), 3, 2).alias("w"),
        arrays.zip_shortest(F.array(F.lit(1), F.lit(2), F.lit(3)), F.array(F.lit(7), F.lit(8))).alias("z"),
        arrays.consecutive_pairs(F.array().cast("array<bigint>")).alias("none"),
    ).first()
    assert (row.fl, row.fr) == (-5, 3)
    assert row.sl == [5, 4, 2, -1, -5]
    assert row.w == [[1, 2, 3], [3, 4, 5], [5, 6, 7], [7, 8]]
    assert [(p.a, p.b) for p in row.z] == [(1, 7), (2, 8)]
    assert row.none == []


def test_computed_lists_are_zipped_once(spark):
    # A Python function cannot run once per element here, so the list it returns must be built before the zip.
    upto = F.udf(lambda n: list(range(n)), "array<int>")
    df = spark.createDataFrame([(0,), (1,), (4,)], "n int")
    got = {r.n: [tuple(p) for p in r.p] for r in df.select("n", arrays.consecutive_pairs(upto("n")).alias("p")).collect()}
    assert got == {0: [], 1: [], 4: [(0, 1), (1, 2), (2, 3)]}


def test_collect_typed_and_transform(spark):
    df = spark.createDataFrame([('[1,2,3,4,"HELLO",true,2.5]',)], "j string")
    row = df.select(
        columns.collect_typed(F.try_variant_get(F.parse_json("j"), "$", "array<variant>"), fn=lambda x: x + 1).alias("p"),
        columns.transform_array(F.array(F.lit(17), F.lit(3)), fn=lambda x: x * 2).alias("d"),
    ).first()
    assert row.p == [2, 3, 4, 5]
    assert row.d == [34, 6]


def test_spread_keys_examples(spark):
    df = spark.createDataFrame([("1001",), ("20170524000001",)], "k string")
    rows = layout.spread_keys(df, "k").collect()
    assert rows[0].md5_key == "b8c37e33_1001"
    assert rows[1].reversed_key == "10000042507102"


def test_partitioners(spark):
    df = spark.createDataFrame([("13512345678", 3), ("13899999999", -3), ("1", 4), ("182", 1)], "p string, t long")
    prefix = {r.p: r.part for r in layout.partition_by_prefix(df, "p", {"135": 1, "136": 2, "137": 3, "138": 4}).collect()}
    parity = {r.t: r.part for r in layout.partition_by_parity(df, "t").collect()}
    assert prefix == {"13512345678": 1, "13899999999": 4, "1": 0, "182": 0}
    assert parity == {3: 0, -3: 1, 4: 1, 1: 0}


def test_rank_ties_survive_and_order(spark):
    df = spark.createDataFrame([("a", 1, 9), ("b", 3, 7), ("c", 2, 1), ("d", -3, 9)], "phone string, up long, down long")
    totals = layout.partition_by_parity(aggregates.traffic_totals(df), "total")
    ranked = ordering.with_position(totals, [F.col("part"), F.col("total").desc(), F.col("phone")], "pos", "part")
    got = sorted((r.part, r.pos, r.phone) for r in ranked.collect())
    assert got == [(0, 1, "c"), (1, 1, "a"), (1, 2, "b"), (1, 3, "d")]


def test_lookup_joins_quirks(spark):
    facts = spark.createDataFrame([(1, "01", 5), (2, "01", 6), (3, "1", 7), (4, None, 8)], "id long, pid string, amount int")
    dim = spark.createDataFrame([("01", "old", 1), ("01", "new", 2)], "pid string, pname string, line_no int")
    latest = joins.latest_per_key(dim, "pid", ["line_no"], ["pname"])
    shuffle = {r.id: r.pname for r in joins.shuffle_lookup_join(facts, latest, "pid", default="").collect()}
    bcast = {r.id: r.pname for r in joins.broadcast_lookup_join(facts, latest, "pid").collect()}
    assert shuffle == {1: "new", 2: "new", 3: "", 4: ""}
    assert bcast == {1: "new", 2: "new", 3: None, 4: None}


def test_salted_and_bypass_joins_equal_plain_join(spark):
    # Made-up keys: one hot key, NULLs and a fan-out key.
    left = spark.createDataFrame([(i, "hot" if i % 2 else ("k%d" % (i % 5) if i % 7 else None)) for i in range(400)], "id long, k string")
    right = spark.createDataFrame([("hot", "H"), ("k1", "A"), ("k1", "B"), ("k3", "C")], "k string, v string")
    plain = sorted(map(tuple, left.join(right, "k", "left").select("id", "k", "v").collect()), key=repr)
    salted = sorted(map(tuple, joins.salted_join(left, right, ["k"], "left", salts=8, share=0.1).select("id", "k", "v").collect()), key=repr)
    bypass = sorted(map(tuple, joins.null_bypass_join(left, right, "k").select("id", "k", "v").collect()), key=repr)
    assert salted == plain and bypass == plain


def test_salted_aggregate_equals_plain(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("a", 5), ("b", None), ("c", -2)] * 7, "k string, v long")
    got = sorted(map(tuple, aggregates.salted_aggregate(df, "k", "v", salts=4).collect()), key=repr)
    want = sorted(map(tuple, df.groupBy("k").agg(F.count(F.lit(1)), F.sum("v"), F.min("v"), F.max("v"), F.avg("v")).collect()), key=repr)
    assert got == want


def test_relational_helpers(spark):
    tuples = spark.createDataFrame([("TOM", 20), ("Jerry", 10), ("Spike", 15)])
    typed = relational.project_typed(tuples, "name string, age int", by_position=True)
    assert [tuple(r) for r in relational.filter_rows(typed, "age > 12").orderBy("age").collect()] == [("Spike", 15), ("TOM", 20)]
    assert relational.sql_query(spark, "SELECT name FROM {t} WHERE name = 'TOM'", t=typed).count() == 1
    assert relational.filter_text(typed, "name", "Sp", "startswith").count() == 1
    labeled = relational.classify_rows(typed, [(F.col("age") > 18, "adult"), (F.col("age") > 12, "teen")], "child", "c")
    assert {r.name: r.c for r in labeled.collect()} == {"TOM": "adult", "Spike": "teen", "Jerry": "child"}
    assert relational.union_all(typed, typed).count() == 6
    assert relational.distinct_rows(relational.union_all(typed, typed)).count() == 3


def test_cell_visibility_and_writes(spark):
    log = spark.createDataFrame(
        [("r", "f", "q", 1, 1, "put", "a"), ("r", "f", "q", 2, 2, "delete_column", None),
         ("r", "f", "q", 2, 3, "put", "b"), ("r", "f", "q", 3, 4, "put", "c"), ("r", "f", "q", 3, 4, "put", "c")],
        "row_key string, family string, qualifier string, ts long, seq long, op string, value string",
    )
    assert [(r.ts, r.value) for r in cells.versions(log).collect()] == [(3, "c")]
    more = cells.cells_put(log, spark.createDataFrame([("r", "f", "x", 10, "v")], "row_key string, family string, qualifier string, ts long, value string"))
    gone = cells.cells_delete(more, spark.createDataFrame([("r", "f")], "row_key string, family string"), ts=10)
    assert more.filter("qualifier = 'x'").first().seq > 4
    assert cells.latest(more).count() == 2 and cells.latest(gone).count() == 0


def test_compare_filters(spark):
    df = spark.createDataFrame([("id01", "c_f2", "cert_no", "110125"), ("id01", "c_f1", "name", "Abc")], "row_key string, family string, qualifier string, value string")
    a = cells.compare_flag(df, "value", "=", "binary", "110125")
    c = cells.compare_flag(df, "value", "=", "substring", "aB")
    p = cells.compare_flag(df, "qualifier", "<", "binary_prefix", "d")
    assert [tuple(r) for r in df.select(a, c, p).collect()] == [(True, False, True), (False, True, False)]
    with pytest.raises(ValueError):
        cells.compare_flag(df, "value", "<", "regex", "x")


def test_document_batch_operations(spark):
    docs = spark.createDataFrame([("2", 1, '{"id":"2","title":"t","content":"c"}')], "doc_id string, version long, source string")
    patched = documents.docs_update(docs, spark.createDataFrame(
        [("2", '{"title":"T","content":"C","createDate":"2017-8-22"}'), ("9", '{"a":1}')], "doc_id string, patch string"))
    rows = {r.doc_id: r for r in patched.collect()}
    assert json.loads(rows["2"].source) == {"id": "2", "title": "T", "content": "C", "createDate": "2017-8-22"}
    assert rows["2"].version == 2 and rows["9"].result == "not_found"
    up = documents.docs_upsert(docs.limit(0), spark.createDataFrame([("5", '{"user":"u"}', '{"id":5}')], "doc_id string, patch string, insert string"))
    assert json.loads(up.first().source) == {"id": 5} and up.first().version == 1
    kept, report = documents.docs_delete(docs, spark.createDataFrame([("2",), ("7",)], "doc_id string"))
    assert kept.count() == 0 and {r.doc_id: r.result for r in report.collect()} == {"2": "deleted", "7": "not_found"}
    put = documents.docs_put(docs, spark.createDataFrame([("2", "{}"), ("3", '{"x":1}')], "doc_id string, source string"))
    assert {r.doc_id: (r.version, r.result) for r in put.collect()} == {"2": (2, "updated"), "3": (1, "created")}


def test_multi_get_repeats(spark):
    docs = spark.createDataFrame([("1", 1, "{}"), ("2", 1, "{}"), ("3", 1, "{}")], "doc_id string, version long, source string")
    reqs = spark.createDataFrame([(1, "1"), (2, "2"), (3, "3"), (4, "2"), (5, "9")], "position long, doc_id string")
    assert sorted(r.position for r in documents.multi_get(docs, reqs).collect()) == [1, 2, 3, 4]


def test_wildcard_and_fuzzy_rules():
    assert text.wildcard_to_like("a*b?c%_") == "a%b_c\\%\\_"
    assert [search.fuzzy_edits(q) for q in ("ab", "abcde", "abcdef")] == [0, 1, 2]


def test_parse_date_and_nested(spark):
    df = spark.createDataFrame([("2017-8-22",), ("2026-13-1",), ("x",)], "t string")
    assert [r.d for r in df.select(columns.parse_date("t").alias("d")).collect()] == [dt.date(2017, 8, 22), None, None]
    nested = spark.createDataFrame([(["a", "b"], {"k": 1}, ("s", "c"))], "xs array<string>, m map<string,int>, st struct<street:string,city:string>")
    row = nested.select(columns.select_nested(["xs", 2]), columns.map_value("m", "k"), columns.select_nested(["st", "city"])).first()
    assert tuple(row) == ("b", 1, "c")


@pytest.mark.parametrize("width", [1, 3, 1 << 20])
def test_keyed_scan_matches_window(spark, width):
    from pyspark.sql import Window

    # Invented rows: key "a" spans many chunks, key "b" few; some values are NULL.
    rows = [("a", i, (i % 4) if i % 3 else None) for i in range(1, 40)] + [("b", i * 7, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, s long, v int")
    out = ordering.keyed_scan(df, "k", "s", F.col("v"), "last", "last_ex", inclusive=False, chunk_width=width)
    out = ordering.keyed_scan(out, "k", "s", F.col("v"), "sum", "run", chunk_width=width)
    w = Window.partitionBy("k").orderBy("s")
    want = df.select(
        "k", "s",
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("last_ex"),
        F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias("run"),
    )
    got = sorted(tuple(r) for r in out.select("k", "s", "last_ex", "run").collect())
    assert got == sorted(tuple(r) for r in want.collect())


def test_keyed_scan_single_window_path(spark):
    rows = [("a", i, (i % 4) if i % 3 else None) for i in range(1, 20)]
    df = spark.createDataFrame(rows, "k string, s long, v int")
    chunked = ordering.keyed_scan(df, "k", "s", F.col("v"), "last", "o", inclusive=False, chunk_width=4)
    single = ordering.keyed_scan(df, "k", "s", F.col("v"), "last", "o", inclusive=False, chunk_width=None)
    assert sorted(map(tuple, chunked.collect())) == sorted(map(tuple, single.collect()))


def test_append_changes_and_wide_cells(spark):
    from kiln.session import scratch_path

    store = scratch_path(spark, "store")
    base = spark.createDataFrame([("r", "f", "q", 1, 1, "put", "a")], "row_key string, family string, qualifier string, ts long, seq long, op string, value string")
    base.write.parquet(store)
    log = cells.append_changes(store, spark.createDataFrame([("r", "f", "q", 2, 2, "put", "b")], base.schema))
    assert [(r.ts, r.value) for r in cells.latest(log).collect()] == [(2, "b")]
    wide = spark.createDataFrame([("u1", "ann", 30), ("u2", None, None)], "uid string, name string, age int")
    got = sorted(tuple(r) for r in cells.to_cells(wide, "uid", "info", ["name", "age"], 5).collect())
    assert got == [("u1", "info", "age", 5, "30"), ("u1", "info", "name", 5, "ann")]


def test_cell_read_operators(spark):
    log = spark.createDataFrame(
        [("id1", "c_f1", "sex", 1, 1, "put", "m"), ("id1", "c_f1", "name", 1, 2, "put", "a"), ("id1", "c_f1", "name", 2, 3, "put", "b"),
         ("id2", "c_f1", "sex", 1, 4, "put", "F "), ("id2", "c_f1", "name", 1, 5, "put", "c"), ("id3", "c_f1", "name", 3, 6, "put", "d")],
        "row_key string, family string, qualifier string, ts long, seq long, op string, value string",
    )
    assert [r.value for r in cells.get_rows(log, ["id1", "nope"], "c_f1", "name", ts=1).collect()] == ["a"]
    latest = cells.latest(log)
    keep = sorted(r.row_key for r in cells.where_column(latest, "c_f1", "sex", F.col("value") == "m").collect())
    keep_missing = sorted(r.row_key for r in cells.where_column(latest, "c_f1", "sex", F.col("value") == "m", if_missing=True).collect())
    assert keep == ["id1"] and keep_missing == ["id1", "id3"]
    assert [r.row_key for r in cells.page_after(log, "id1", 1).collect()] == ["id2", "id2"]
    assert sorted(r.row_key for r in cells.scan_range(log, "id1", "id3", 1).collect()) == ["id1", "id1"]
    stop_at_f = cells.while_match(latest, F.col("value") != "F ")
    assert sorted((r.row_key, r.qualifier) for r in stop_at_f.collect()) == [("id1", "name"), ("id1", "sex"), ("id2", "name")]


def test_get_rows_by_a_table_of_keys(spark):
    log = spark.createDataFrame(
        [("id1", "f", "q", 1, 1, "put", "a"), ("id2", "f", "q", 1, 2, "put", "b"), ("id2", "f", "q", 2, 3, "put", "c")],
        "row_key string, family string, qualifier string, ts long, seq long, op string, value string",
    )
    keys = spark.createDataFrame([("id2",), ("id2",), ("nope",), (None,)], "row_key string")
    assert [(r.row_key, r.value) for r in cells.get_rows(log, keys).collect()] == [("id2", "c")]


def test_user_aggregate_groups_null_and_nan_keys(spark):
    from kiln.operators.udfs import apply_udaf

    nan = float("nan")
    rows = [(None, 1.0, 1), (None, 1.0, 2), (2**60 + 1, nan, 3), (2**60 + 1, nan, None), (2**60, nan, 5)]
    df = spark.createDataFrame(rows, "k bigint, x double, v int").repartition(3)
    out = apply_udaf(
        df, ["k", "x"], "v", lambda: (0, 0), lambda s, v: (s[0] + 1, s[1] + (v or 0)),
        lambda a, b: (a[0] + b[0], a[1] + b[1]), lambda s: f"{s[0]}:{s[1]}", "n bigint, total bigint", "string",
    )
    assert sorted((r.k or 0, r.result) for r in out.collect()) == [(0, "2:3"), (2**60, "1:5"), (2**60 + 1, "2:3")]


def test_mapping_modes(spark):
    from kiln.operators.documents import apply_mapping

    docs = spark.createDataFrame([("d1", '{"title": "t", "extra": 5}'), ("d2", '{"title": "u"}')], "doc_id string, source string")
    found = {mode: apply_mapping(docs, {"title": "text"}, mode) for mode in ("strict", "true", "false")}
    titles = {mode: {r.doc_id: r.title for r in typed.collect()} for mode, (typed, _) in found.items()}
    assert titles == {"strict": {"d1": None, "d2": "u"}, "true": {"d1": "t", "d2": "u"}, "false": {"d1": "t", "d2": "u"}}
    assert {r.doc_id: r.added_fields for r in found["true"][0].collect()} == {"d1": {"extra": "5"}, "d2": {}}
    assert "added_fields" not in found["false"][0].columns


def test_sorted_files_keep_each_key_whole(spark):
    rows = [(f"o{i % 7}", i % 5) for i in range(60)]
    df = spark.createDataFrame(rows, "order_id string, price int").repartition(6)
    laid_out = {
        "then by price": ordering.secondary_sort(df, "order_id", [F.col("price").desc()], 4),
        "by both": ordering.sort_by(df.repartition(4, "order_id"), ["order_id", F.col("price").desc()]),
        "by key": ordering.cluster_by(df, ["order_id"], 4),
    }
    for name, out in laid_out.items():
        parts = {}
        for r in out.withColumn("part", F.spark_partition_id()).collect():
            parts.setdefault(r.part, []).append((r.order_id, 0 if name == "by key" else -r.price))
        assert all(part == sorted(part) for part in parts.values()), name
        assert sum(len({k for k, _ in part}) for part in parts.values()) == 7, name


def test_appended_salt_is_a_repeatable_number_below_ten(spark):
    from kiln.operators.udfs import make_append_salt

    df = spark.createDataFrame([("ann", i) for i in range(50)] + [(None, 50), ("bo", None)], "name string, id long")
    runs = [[r.s for r in df.select(make_append_salt(seed)("name", "id").alias("s")).collect()] for seed in (7, 7, 8)]
    assert runs[0] == runs[1] != runs[2] and runs[0][50] is None
    salts = [float(s[3:]) for s in runs[0][:50]]
    assert all(0 <= x < 10 for x in salts) and len(set(salts)) == 50


def test_a_second_run_replaces_the_output(spark, tmp_path):
    from kiln.plans.files import word_count_job
    from kiln.sources.versions import current_version, replace_output

    # Files in folders of folders, one of them empty.
    (tmp_path / "in" / "a" / "b").mkdir(parents=True)
    (tmp_path / "in" / "a" / "one.txt").write_text("x y\nx")
    (tmp_path / "in" / "a" / "b" / "two.txt").write_text("y  y\n")
    (tmp_path / "in" / "none.txt").touch()
    out = str(tmp_path / "out")
    assert {r.word: r["count"] for r in word_count_job(spark, str(tmp_path / "in"), out).collect()} == {"x": 2, "y": 3, "": 1}
    first = current_version(spark, out)
    (tmp_path / "in" / "a" / "one.txt").write_text("z")
    (tmp_path / "in" / "a" / "b" / "two.txt").write_text("z")
    assert [tuple(r) for r in word_count_job(spark, str(tmp_path / "in"), out).collect()] == [("z", 2)]
    assert spark.read.text(current_version(spark, out)).collect()[0].value == "z\t2"
    # The former version is still whole for those who read it, and a failed run changes nothing.
    assert spark.read.text(first).count() == 3
    before = current_version(spark, out)
    with pytest.raises(ZeroDivisionError):
        replace_output(spark, out, lambda folder: 1 / 0)
    assert current_version(spark, out) == before


def test_text_after_a_json_object_is_an_error(spark):
    from kiln.functions.json import as_object_map, parse_object

    texts = ['{"a":1}', ' {"a":[1]} ', '{"a":1} tail', '{"a":1}]', '{"a":1},"b":2', '{"a":1}}', '{"a":1}{}', "[1]", "{", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(as_object_map("t").isNotNull().alias("m"), parse_object("t").isNotNull().alias("p")).collect()
    assert [r.m for r in rows] == [r.p for r in rows] == [True, True] + [False] * 9


def test_whole_files_include_empty_ones(spark, tmp_path):
    from kiln.sources.files import read_whole_files

    (tmp_path / "in" / "a b+c").mkdir(parents=True)
    (tmp_path / "in" / "a b+c" / "é%20.txt").touch()
    (tmp_path / "in" / "full.txt").write_bytes(b"x\n")
    (tmp_path / "in" / "other.bin").touch()
    for glob, names in ((None, 3), ("*.txt", 2)):
        rows = {r.path.removeprefix(f"file:{tmp_path}/in/"): r for r in read_whole_files(spark, str(tmp_path / "in"), glob).collect()}
        assert len(rows) == names and bytes(rows["a b+c/é%20.txt"].content) == b"" and bytes(rows["full.txt"].content) == b"x\n"
        assert abs(rows["full.txt"].modified - rows["a b+c/é%20.txt"].modified).total_seconds() < 60


def test_fields_of_many_lines(spark):
    from kiln.operators.udfs import SplitFields, apply_udtf

    # More lines in one partition than a batch holds, then the odd ones.
    odd = [("\t\t", []), ("", [""]), (None, []), ("\ta\t\tb\t", ["", "a", "", "b"]), ("漢\t é", ["漢", " é"])]
    lines = [f"x{i}\ty" for i in range(25_000)] + [line for line, _ in odd]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string").coalesce(1)
    found = apply_udtf(spark, df, "fields_of_lines", SplitFields).filter("line_no >= 24999").orderBy("line_no", "field_no")
    wanted = [(24_999, 1, "x24999"), (24_999, 2, "y")]
    wanted += [(25_000 + i, n, f) for i, (_, fields) in enumerate(odd) for n, f in enumerate(fields, 1)]
    assert [tuple(r) for r in found.collect()] == wanted
