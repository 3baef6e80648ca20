"""Document jobs checked against a plain-Python fold of the change log (a brute-force reference)."""

import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from kiln.plans import documents
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _obj(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def fold(con):
    rows = con.sql("SELECT DISTINCT ON (seq) seq, doc_id, action, source, upsert_source FROM doc_changes ORDER BY seq").fetchall()
    docs, results = {}, {}
    for seq, doc_id, action, source, ups in rows:
        present = doc_id in docs
        res, ver = "rejected", None
        if action == "index":
            d = _obj(source)
            if d is not None:
                ver = docs[doc_id][0] + 1 if present else 1
                res = "updated" if present else "created"
                docs[doc_id] = (ver, d)
        elif action == "update":
            if not present:
                res = "not_found"
            else:
                p = _obj(source)
                if p is not None:
                    ver = docs[doc_id][0] + 1
                    docs[doc_id] = (ver, {**docs[doc_id][1], **p})
                    res = "updated"
        elif action == "upsert":
            if present:
                p = _obj(source)
                if p is not None:
                    ver = docs[doc_id][0] + 1
                    docs[doc_id] = (ver, {**docs[doc_id][1], **p})
                    res = "updated"
            else:
                d = _obj(ups)
                if d is not None:
                    ver, res = 1, "created"
                    docs[doc_id] = (1, d)
        elif action == "delete":
            if present:
                ver, res = docs[doc_id][0] + 1, "deleted"
                del docs[doc_id]
            else:
                res = "not_found"
        results[seq] = (doc_id, action, res, ver)
    return docs, results


def test_apply_changes_matches_fold(spark, folder):
    docs, _ = fold(duck(folder))
    got = {r.doc_id: (r.version, json.loads(r.source)) for r in documents.docs_apply_changes(spark, folder).collect()}
    assert got == {k: (v, d) for k, (v, d) in docs.items()}


def test_change_results_match_fold(spark, folder):
    _, results = fold(duck(folder))
    got = {r.seq: (r.doc_id, r.action, r.result, r.version) for r in documents.docs_change_results(spark, folder).collect()}
    assert got == results


TERM = re.compile(r"[^\W\d_]+|\d+", re.UNICODE)


def terms(text):
    import regex

    return regex.findall(r"\p{Han}|(?:(?!\p{Han})[\p{L}\p{N}])+", text.lower())


def test_postings_match_brute_force(spark, folder):
    docs, _ = fold(duck(folder))
    want = {}
    for doc_id, (_, d) in docs.items():
        for field in ("title", "content"):
            if isinstance(d.get(field), str):
                ts = terms(d[field])
                for t in ts:
                    key = (field, t, doc_id)
                    want[key] = (want.get(key, (0, 0))[0] + 1, len(ts))
    got = {(r.field, r.term, r.doc_id): (r.tf, r.doc_len) for r in documents.term_postings(spark, folder).collect()}
    assert got == want


def test_bm25_matches_brute_force(spark, folder):
    docs, _ = fold(duck(folder))
    q = sorted(set(terms("lucene 全文 RESTful")))
    tfs, dls = {}, {}
    for doc_id, (_, d) in docs.items():
        ts = [t for f in ("title", "content") if isinstance(d.get(f), str) for t in terms(d[f])]
        dls[doc_id] = len(ts)
        tfs[doc_id] = {t: ts.count(t) for t in q if t in ts}
    n = len(docs)
    avgdl = sum(dls.values()) / n
    df = {t: sum(1 for x in tfs.values() if t in x) for t in q}
    scores = {}
    for doc_id, tf in tfs.items():
        if tf:
            scores[doc_id] = sum(
                math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * c * 2.2 / (c + 1.2 * (1 - 0.75 + 0.75 * dls[doc_id] / avgdl))
                for t, c in tf.items()
            )
    ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = documents.search_text_bm25(spark, folder).orderBy("rank").collect()
    assert [(r.rank, r.doc_id) for r in got] == [(i + 1, d) for i, (d, _) in enumerate(ranked)]
    for r, (_, s) in zip(got, ranked):
        assert abs(r.score - s) < 1e-9 and r.total_hits == len(scores)


def test_searches_match_brute_force(spark, folder):
    docs, _ = fold(duck(folder))

    def ids(pred, field):
        return sorted(d for d, (_, doc) in docs.items() if isinstance(doc.get(field), str) and any(pred(t) for t in terms(doc[field])))

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    cases = [
        (documents.search_term, ids(lambda t: t == "全", "content")),
        (documents.search_wildcard, ids(lambda t: t.startswith("pra"), "title")),
        (documents.search_fuzzy, ids(lambda t: lev(t, "halmur") <= 2, "title")),
        (documents.search_all, sorted(docs)),
    ]
    for job, want in cases:
        rows = job(spark, folder).collect()
        assert sorted(r.doc_id for r in rows) == want
        assert all(r.total_hits == len(want) for r in rows)


def test_dictionary_postings_brute_force(spark, folder):
    docs, _ = fold(duck(folder))
    want = {}
    for doc_id, (_, d) in docs.items():
        for field in ("title", "content"):
            if isinstance(d.get(field), str):
                text = d[field].lower()
                for w in documents.USER_DICTIONARY:
                    n = sum(1 for i in range(len(text)) if text.startswith(w, i))
                    if n:
                        want[(field, w, doc_id)] = n
    got = {(r.field, r.term, r.doc_id): r.tf for r in documents.dictionary_postings(spark, folder).collect()}
    assert got == want


def test_apply_mapping(spark, folder):
    docs, _ = fold(duck(folder))
    rows = {r.doc_id: r for r in documents.docs_apply_mapping(spark, folder).collect()}
    known = set(documents.ARTICLE_MAPPING)
    assert set(rows) == set(docs)
    for doc_id, (_, d) in docs.items():
        unknown = sorted(k for k in d if k not in known)
        r = rows[doc_id]
        assert r.unknown_fields == unknown and r.accepted == (not unknown)
        if r.accepted and "id" in d:
            assert r.id == str(d["id"])


def test_dynamic_mapping(spark, folder):
    docs, _ = fold(duck(folder))
    rows = {(r.mode, r.doc_id): (r.stored, r.searchable) for r in documents.docs_dynamic_mapping(spark, folder).collect()}
    assert len(rows) == 2 * len(docs)
    for doc_id, (_, d) in docs.items():
        assert rows["true", doc_id] == (sorted(d), sorted(d))
        assert rows["false", doc_id] == (sorted(d), sorted(set(d) & set(documents.ARTICLE_MAPPING)))


def test_added_fields_are_searched_only_when_mapped(spark):
    from kiln.operators.documents import resulting_mapping, searchable_part
    from kiln.operators.search import search_term, term_postings

    rows = [("a", 1, '{"title":"x","note":"blue","n":3}'), ("b", 1, '{"title":"blue","n":4}'), ("c", 1, "{}")]
    docs = spark.createDataFrame(rows, "doc_id string, version long, source string")
    found = {}
    for mode in ("true", "false"):
        part = searchable_part(docs, {"title": "text"}, mode)
        assert {r.source for r in part.collect()} == {r[2] for r in rows}
        postings = term_postings(part.select("doc_id", F.col("searchable").alias("source")), ["title", "note"])
        found[mode] = [r.doc_id for r in search_term(postings, "note", "blue").collect()]
    assert found == {"true": ["a"], "false": []}
    types = {mode: {r.field: r.type for r in resulting_mapping(docs, {"title": "text"}, mode).collect()} for mode in found}
    assert types == {"true": {"title": "text", "note": "text", "n": "long"}, "false": {"title": "text"}}


def test_parse_create_dates(spark, folder):
    assert_same(documents.parse_create_dates(spark, folder), duck(folder), documents.PARSE_CREATE_DATES_SQL)


def test_change_results_independent_of_chunking(spark, folder):
    from kiln.operators.documents import change_results
    from kiln.session import load_table

    _, results = fold(duck(folder))
    log = load_table(spark, folder, "doc_changes")
    got = {r.seq: (r.doc_id, r.action, r.result, r.version) for r in change_results(log, chunk_width=7).collect()}
    assert got == results
