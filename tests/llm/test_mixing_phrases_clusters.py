"""Source mixing, phrase mining and clustering against plain Python, on small made-up tables."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kiln.llm import clusters, mixing, phrases, queries
from kiln.llm.tables import small_batches

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def targets(sizes, weights, most):
    """Share all words by weight; give what is above a limit to the others until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        rest = [s for s in names if s not in fixed]
        share = {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        above = {s: most * sizes[s] for s in rest if share[s] > most * sizes[s]}
        if not above:
            return fixed | share
        fixed |= above


@pytest.fixture(scope="module")
def mixed_docs(spark):
    rng = random.Random(1)
    sources = ["web"] * 60 + ["books", "Zed", "é", "small", None, ""]
    rows = [(i, " ".join(["w"] * rng.randrange(40)), rng.choice(sources), 7.5) for i in range(3000)]
    rows += [(5000, None, "web", 0.0), (None, "a b\tc\x0bd　e", "tiny", None), (5001, "", "empty", None), rows[0], rows[0]]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, target double")


def test_mixing_equals_plain_shares(mixed_docs):
    rows, docs = mixed_docs
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len(WORDS.findall(text or ""))
    want = targets(sizes, (1, 2, 3), 3)
    found = mixing.with_copies(docs).collect()
    assert len(found) == len(rows) and sizes["tiny"] == 4
    taken, spread = Counter(), Counter()
    for r in found:
        assert r.size == len(WORDS.findall(r.text or "")) and r.source_size == sizes[r.source]
        assert math.isclose(r.target, want[r.source], rel_tol=1e-9, abs_tol=1e-9)
        rate = r.target / r.source_size if r.source_size else 0
        assert math.floor(rate) <= r.copies <= math.floor(rate) + 1 and r.copies <= 3
        taken[r.source] += r.copies * r.size
        spread[r.source] += r.size**2 * (rate % 1) * (1 - rate % 1)
    for source, target in want.items():
        assert abs(taken[source] - target) <= 4 * spread[source] ** 0.5 + 1e-6, source
    assert want["small"] == 3 * sizes["small"] == taken["small"]


def test_mix_repeats_rows_and_reruns_agree(mixed_docs):
    _, docs = mixed_docs
    first, again = (Counter({r.doc_id: r.n for r in mixing.mixed_documents(d).groupBy("doc_id").agg({"*": "count"}).withColumnRenamed(
        "count(1)", "n").collect()}) for d in (docs, docs.repartition(7)))
    assert first == again
    copies = Counter()
    for r in mixing.with_copies(docs).collect():
        copies[r.doc_id] += r.copies
    assert first == +copies and mixing.mixed_documents(docs).columns == docs.columns


def brute_collocations(rows, least, longest, covered):
    """All phrases, counted and scored one by one."""
    counts, total = {}, Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            own.update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        hidden = set()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for q in (p[i : i + size] for i in range(len(p) - size + 1)):
                    if 100 * a >= covered * own[q]:
                        hidden.add(q)
        scored = []
        for p in frequent.keys() - hidden:
            a, n = frequent[p], total[lang]
            score, _, l, r = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r, n))
        for rank, (score, a, phrase, l, r, n) in enumerate(sorted(scored), 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


@pytest.mark.parametrize("covered", [100, 60])
def test_collocations_equal_brute_force(spark, covered, monkeypatch):
    monkeypatch.setattr(phrases, "PART_WORDS", 50)
    rng = random.Random(2)
    words = ["New", "york", "is", "the", "big", "apple", "é　x", "漢字", "K", "\x00", "\x1c", "ſ"]
    joins = [" "] * 12 + ["  ", "\t", ". ", ",", "\r\n", "\x0b", " \x85 "]
    rows = []
    for i in range(500):
        parts = [rng.choice([*words, "new york", "the big apple", "New York is big"]) + rng.choice(joins) for _ in range(rng.randrange(12))]
        rows.append((rng.choice(["en", "en", "en", None, "und", "de"]), "".join(parts), i))
    rows += [("en", "again " * 300, 1), ("en", None, 2), ("en", "", 3), (None, "...", None), ("en", "z" * 100_000, 4), ("xx", "rare", 5)]
    docs = spark.createDataFrame(rows, "lang string, text string, a long").repartition(3)
    found = phrases.collocations(docs, least=8, covered=covered)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = brute_collocations([r[:2] for r in rows], 8, 5, covered)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 50
    few = phrases.collocations(docs, least=8, covered=covered, top=3)
    assert sorted(map(tuple, few.collect())) == [r for r in want if r[1] <= 3]


def test_collocations_of_no_text(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert phrases.collocations(spark.createDataFrame([("en", None), (None, "a b")], "lang string, text string")).count() == 0


def test_rare_phrases_are_not_counted_one_by_one(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(400)) + ". new york city." for _ in range(60)]
    docs = spark.createDataFrame([("en", t) for t in texts] + [("de", "new york")], "lang string, text string").repartition(4)
    blocks = phrases.word_blocks(docs, block_words=1000)
    found = Counter()
    for r in phrases.phrase_counts(blocks, longest=3, least=50).filter("size > 1").collect():
        found[r.lang, r.phrase, r["size"]] += r.n
    for phrase in ("new york", "york city", "new york city"):
        assert found.pop(("en", phrase, phrase.count(" ") + 1)) == 60
    # Over 20,000 different pairs of words occur once or a few times.
    assert len(found) < 20


def test_phrases_come_once_from_each_core(spark):
    cores = spark.sparkContext.defaultParallelism
    texts = [("en", "new york city. " * 40)] * (20 * cores)
    docs = spark.createDataFrame(texts, "lang string, text string").repartition(3 * cores)
    counted = phrases.phrase_counts(phrases.word_blocks(docs, block_words=100), longest=3, least=50).collect()
    rows = Counter(r.phrase for r in counted)
    assert len(rows) == 6 and max(rows.values()) <= cores
    assert sum(r.n for r in counted) == 6 * 40 * len(texts)


@pytest.mark.parametrize("limit", [1, 3000, 1 << 20])
def test_counts_add_up_within_any_memory(limit):
    rng = random.Random(6)
    rows = [{"phrase": f"p{min(int(rng.expovariate(0.01)), 900)}", "size": 1, "n": rng.randrange(1, 9)} for _ in range(20_000)]
    found = pa.Table.from_batches(phrases.added_up(iter(pa.Table.from_pylist(rows).to_batches(100)), limit)).to_pylist()
    want, sums = Counter(), Counter()
    for into, given in ((want, rows), (sums, found)):
        for r in given:
            into[r["phrase"]] += r["n"]
    assert sums == want
    assert len(found) == len(want) if limit > 3000 else len(want) < len(found) < len(rows)


def test_small_batches_hold_few_large_rows(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    large = spark.range(0, 8, 1, 1).selectExpr("repeat('x', 1000000) AS text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    with small_batches(spark, "2m"):
        assert max(r.n for r in large.mapInArrow(sizes, "n long").collect()) < 8
    assert spark.conf.get(name) == before


def test_pair_numbers_by_address_and_sorted():
    rng = np.random.default_rng(0)
    left = np.concatenate([rng.integers(0, 40, 150_000), rng.integers(0, 300_000, 20_000)])
    right = np.concatenate([rng.integers(900, 1100, 150_000), rng.integers(0, 5, 20_000)])
    numbers, counts, examples = phrases.pair_numbers(left, right)
    want = Counter(zip(left.tolist(), right.tolist()))
    assert counts.tolist() == sorted(want.values(), reverse=True)
    assert (left[examples][numbers] == left).all() and (right[examples][numbers] == right).all()
    assert all(want[left[e], right[e]] == n for e, n in zip(examples.tolist(), counts.tolist()))


def brute_clusters(vectors, k, rounds):
    """vec_id to cluster and distance, and the centroids, in Python's own numbers."""
    own = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    first = sorted(own, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    centroids = [own[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for v in own.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(c) // len(groups[j]) for c in zip(*groups[j])] if j in groups else c for j, c in enumerate(centroids)]
    return {i: nearest(v)[::-1] for i, v in own.items()}, centroids


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    # Coarse values and repeated vectors bring many ties.
    vectors = {i: (np.round(rng.standard_normal(4) * 2) / 2).tolist() for i in range(400)}
    odd = [None, [], [1.0] * 3, [1.0] * 5, [None, 1.0, 1.0, 1.0], [float("nan")] * 4, [float("-inf"), 0.0, 0.0, 0.0]]
    rows = [(i, v, 1) for i, v in vectors.items()] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int").repartition(3)
    found, centroids = clusters.cluster_vectors(table, clusters=30, rounds=4, dimensions=4)
    want, places = brute_clusters(vectors, 30, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == want
    assert centroids.tolist() == places
    for r in clusters.with_inertia(found, centroids).collect():
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.inertia == sum(d for _, d in want.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, places[r.cluster])).encode()).hexdigest()


def test_clusters_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    none, centroids = clusters.cluster_vectors(spark.createDataFrame([(1, None)], schema))
    assert clusters.with_inertia(none, centroids).count() == 0
    two = spark.createDataFrame([(1, [0.5] * 64), (2, [0.5] * 64), (2, [-0.5] * 64)], schema)
    rows = clusters.with_inertia(*clusters.cluster_vectors(two)).collect()
    assert sorted((r.vec_id, r.distance) for r in rows) == [(1, 0), (2, 0), (2, 0)] and len({r.cluster for r in rows}) == 2
    with pytest.raises(Exception, match="scale the vectors down"):
        clusters.cluster_vectors(spark.createDataFrame([(1, [1e30] * 64)], schema))


def test_query_results_have_their_columns(spark, sf_small):
    assert queries.mixed_sources(spark, sf_small).columns == ["doc_id", "size", "source_size", "target", "taken"]
    found = queries.vector_clusters(spark, sf_small)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()}
    kept = {i: v for i, v in vectors.items() if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == brute_clusters(kept, 40, 5)[0]
