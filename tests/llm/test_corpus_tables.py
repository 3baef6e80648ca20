"""Corpus operators and pipeline stages on tables with odd rows, clashing column names or no rows at all."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from kiln.llm import dropout, exact, neighbours, packing, quality, simhash, token_counts, token_files, toxicity, warc

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")
BYTES = os.path.join(FOLDER, "byte_bpe_50k.json")
# Columns that bear the names of results and common helper columns.
SCHEMA = """doc_id long, text string, lang string, score double, label int, component_id long, fingerprint long, kept boolean,
            n_tokens long, ids binary, piece int, `_n` int, id long"""


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", *[None] * 10) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: good ones of many words, bad ones that repeat two, toxic ones that "grumble", odd rows."""
    rng = random.Random(4)
    words = [a + b for a in ("ba", "ri", "tor", "men", "lu", "ska") for b in ("n", "del", "mos", "tic", "ra", "ven", "po")]
    texts, labels = [], []
    for i in range(400):
        toxic, good = i % 5 == 0, i % 4 != 1
        sentences = [" ".join(rng.choices(words, k=9)) if good else "buy now " * 5 for _ in range(6)]
        if toxic:
            sentences.insert(rng.randrange(6), "you grumble you")
        texts.append((i, ". ".join(sentences)))
        labels.append((i, int(good), int(toxic)))
    clean = [t for t, (_, good, toxic) in zip(texts, labels) if good and not toxic]
    texts += [(1000, clean[0][1]), (1001, clean[1][1] + " "), (1002, None), (1003, ""), (1004, None), clean[2], (None, clean[3][1])]
    texts.append((1005, " ".join(rng.choices(words, k=60_000))))
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    odd_labels = [*labels, (5000, 1, 0), (1002, None, None)]
    spark.createDataFrame(odd_labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, labels


def test_stages_keep_clean_documents_and_columns(spark, corpus):
    folder, labels = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        docs = docs.checkpoint()
        kept.append([r.doc_id for r in docs.select("doc_id").collect()])
    good = {i for i, g, _ in labels if g}
    clean = {i for i, g, toxic in labels if g and not toxic}
    regular = [{i for i in ids if i is not None and i < 1000} for ids in kept]
    assert len(regular[0] ^ good) <= 8 and len(regular[1] ^ clean) <= 16
    # Of equal texts the longest stays, then the smallest id, and one of repeated rows.
    first, second = sorted(clean)[:2]
    assert {first, 1001} <= set(kept[2]) and not {1000, second} & set(kept[2]) and len(kept[2]) == len(set(kept[2]))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(kept[3])


def test_long_documents_pass_deduplication_whole(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet").filter("doc_id >= 1002")
    for _, stage in corpus_pipeline.STAGES[2:]:
        docs = stage(spark, docs, corpus[0])
    lengths = {}
    for row in docs.collect():
        lengths[row.doc_id] = lengths.get(row.doc_id, 0) + row.length
    # The texts without words are copies of each other and hold the end mark alone.
    assert lengths[1002] == 1 and lengths[1005] > 60_000 and len(lengths) == 2


def test_near_copies_under_repeated_and_missing_ids(spark):
    # Made-up texts: "one", "two" and "three" differ; upper case makes near copies that are not equal.
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in ("one", "two", "three"))
    docs = documents(spark, [(1, one), (2, one.upper()), (2, two), (3, two.upper()), (None, three), (None, three.upper())])
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept.collect()) == [(0, three), (1, one), (2, two)]


def test_stages_accept_no_documents(spark, corpus):
    empty = documents(spark, [])
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, corpus[0]).count() == 0, name


def test_operators_accept_no_rows(spark, tmp_path):
    empty = documents(spark, [])
    assert token_counts.with_token_counts(empty.select("doc_id", "text"), PIECES).count() == 0
    assert dropout.encode_with_dropout(empty.select("doc_id", "text"), PIECES, rate=0.1, seed=1).count() == 0
    assert exact.exact_duplicates(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert packing.pack_pieces(packing.token_pieces(empty, BYTES, 2, 64), 64).count() == 0
    files = token_files.write_token_files(empty, BYTES, 2, f"{tmp_path}/ids")
    assert token_files.read_token_files(files).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_pages(pages, f"{tmp_path}/warc").count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.near_duplicate_vectors(vectors).count() == 0


def test_scores_without_labels(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r[0] for r in docs.select(quality.quality_score(docs, labels)).collect()] == [0.5, 0.5]
    assert all(0 <= r[0] <= 1 for r in docs.select(toxicity.toxicity_score(docs, labels)["score"]).collect())


def brute_force_links(vectors):
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    component, before = np.arange(len(unit)), None
    while before is None or (component != before).any():
        before, component = component, np.minimum(component, np.where(linked, component, len(unit)).min(axis=1))
    return {i: (int(linked[i].sum()), int(component[i]), i == component[i]) for i in range(len(unit))}


def found_links(spark, vectors, **settings):
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.near_duplicate_vectors(df, **settings).collect()
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    centers = rng.standard_normal((40, 16))
    rows = [c + rng.standard_normal(16) * s for c in centers for s in (0, 0.05, 0.1, 0.2, 0.25, 0.3)]
    rows += [rows[0]] * 30 + [rows[7] * 1e-3, -rows[7]]
    vectors = np.array(rows, np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [float("inf")] * 16, [1.0] * 8, [1.0] * 8]
    table = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<float>, component string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in neighbours.near_duplicate_vectors(df).collect()}

    want = brute_force_links(vectors)
    want |= {1000 + i: (0, 1000 + i, True) for i in range(6)} | {1006: (1, 1006, True), 1007: (1, 1006, False)}
    assert got == want


def test_vector_links_between_dense_groups(spark):
    # Every vector has hundreds of neighbours at about 0.98 in its own half and as many at about 0.96 in the other.
    rng = np.random.default_rng(8)
    centers = np.zeros((2, 64))
    centers[:, 0], centers[:, 1] = 0.995, (0.1, -0.1)
    vectors = (np.repeat(centers, 400, axis=0) + rng.standard_normal((800, 64)) * 0.143 / 8).astype(np.float32)
    want = brute_force_links(vectors)
    assert {c for _, c, _ in want.values()} == {0}
    assert found_links(spark, vectors) == want


def test_vector_links_of_pairs_beside_a_large_group(spark):
    # The large group has 99.9 % of all links; few projections and a partial audit leave pairs to later rounds.
    rng = np.random.default_rng(9)
    large = rng.standard_normal(64) + rng.standard_normal((900, 64)) * 0.1
    pairs = np.repeat(rng.standard_normal((300, 64)), 2, axis=0) + rng.standard_normal((600, 64)) * 0.2
    vectors = np.concatenate([large, pairs]).astype(np.float32)
    want, got = brute_force_links(vectors), found_links(spark, vectors, tables=3, audited=500)
    assert sum(got[i] != want[i] for i in want) <= 2
