"""Laws checked on generated inputs: skew remedies change nothing, samples partition, retention is idempotent."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kiln.operators import aggregates, cells, joins, layout

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.one_of(st.none(), st.sampled_from(["hot", "a", "b", "c", "01", "1"]))
left_rows = st.lists(st.tuples(st.integers(0, 10**6), keys), min_size=1, max_size=60)
right_rows = st.lists(st.tuples(keys, st.text(max_size=3)), max_size=8)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SETTINGS
@given(left_rows, right_rows)
def test_salted_and_bypass_joins_equal_left_join(spark, left, right):
    l = spark.createDataFrame(left, "id long, k string")
    r = spark.createDataFrame(right, "k string, v string")
    plain = _sorted(l.join(r, "k", "left").select("id", "k", "v"))
    assert _sorted(joins.salted_join(l, r, ["k"], "left", salts=4, share=0.05).select("id", "k", "v")) == plain
    assert _sorted(joins.null_bypass_join(l, r, "k").select("id", "k", "v")) == plain


@SETTINGS
@given(st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(-10**6, 10**6))), min_size=1, max_size=60))
def test_salted_aggregate_equals_plain(spark, rows):
    df = spark.createDataFrame(rows, "k string, v long")
    got = _sorted(aggregates.salted_aggregate(df, "k", "v", salts=3))
    want = _sorted(df.groupBy("k").agg(F.count(F.lit(1)), F.sum("v"), F.min("v"), F.max("v"), F.avg("v")))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:5] == b[:5] and (a[5] is None) == (b[5] is None) and (a[5] is None or abs(a[5] - b[5]) < 1e-9)


@SETTINGS
@given(st.lists(st.text(max_size=6), min_size=1, max_size=40), st.integers(2, 6))
def test_bucket_samples_partition(spark, values, y):
    df = spark.createDataFrame([(v,) for v in values], "k string")
    parts = [layout.bucket_sample(df, "k", x, y) for x in range(1, y + 1)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    assert sorted(r.k for r in union.collect()) == sorted(values)


changes = st.lists(
    st.tuples(
        st.sampled_from(["id1", "id2", "id10"]), st.sampled_from(["f", "g"]), st.sampled_from(["a", "b"]),
        st.integers(0, 6), st.sampled_from(["put", "put", "put", "delete_column", "delete_family", "delete_row"]),
        st.one_of(st.none(), st.text(max_size=3)),
    ),
    min_size=1, max_size=30,
)


def _log(spark, rows):
    data = []
    for seq, (rk, fam, qual, ts, op, val) in enumerate(rows):
        data.append((rk, None if op == "delete_row" else fam, qual if op in ("put", "delete_column") else None,
                     ts, seq, op, val if op == "put" else None))
    return spark.createDataFrame(data, "row_key string, family string, qualifier string, ts long, seq long, op string, value string")


@SETTINGS
@given(changes)
def test_purge_is_idempotent_and_keeps_latest(spark, rows):
    log = _log(spark, rows)
    kept = cells.newest_versions(cells.versions(log), 2).select(*cells.CELL, "ts", "seq", F.lit("put").alias("op"), "value")
    again = cells.newest_versions(cells.versions(kept), 2).select(*cells.CELL, "ts", "seq", F.lit("put").alias("op"), "value")
    assert _sorted(again) == _sorted(kept)
    assert _sorted(cells.latest(kept)) == _sorted(cells.latest(log))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "acct-0"]), st.sampled_from(["x", "y", "z"]), st.integers(0, 1000)), max_size=30))
def test_transfers_conserve_total(spark, rows):
    df = spark.createDataFrame(rows, "src string, dst string, amount long")
    total = aggregates.apply_transfers(df).agg(F.sum("balance")).first()[0]
    assert total in (0, None)
