"""Related documents and items bought together, against comparing all with all."""

import math
import os
import random
from collections import Counter
from itertools import combinations

import pytest
from kiln.operators.together import most_often_together, pair_counts
from kiln.plans import documents
from tests.oracle import duck
from tests.test_documents import fold, terms


def similarities(texts):
    """The cosine of every document with every other, from their term counts."""
    df = Counter(t for counts in texts.values() for t in counts)
    vectors = {}
    for doc, counts in texts.items():
        v = {t: n * math.log(len(texts) / df[t]) for t, n in counts.items()}
        length = math.sqrt(sum(w * w for w in v.values()))
        vectors[doc] = {t: w / length for t, w in v.items() if w} if length else {}
    found = {doc: {} for doc in texts}
    for a, b in combinations(texts, 2):
        score = sum(w * vectors[b].get(t, 0) for t, w in vectors[a].items())
        if score > 0:
            found[a][b] = found[b][a] = score
    return found


def check_related(rows, exact):
    """Exact scores in rank order, no repeats, and at least 80 % of the greatest sum of scores."""
    by_doc = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        by_doc.setdefault(r.doc_id, []).append(r)
        assert math.isclose(r.score, exact[r.doc_id][r.related_id], rel_tol=1e-9)
    for doc, own in by_doc.items():
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1)) and len({r.related_id for r in own}) == len(own)
        assert own == sorted(own, key=lambda r: (-r.score, r.related_id.encode()))
    for doc, scores in exact.items():
        assert len(by_doc.get(doc, [])) == min(5, len(scores)), doc
    best = sum(sum(sorted(s.values())[-5:]) for s in exact.values())
    assert sum(r.score for r in rows) >= 0.8 * best
    return sum(r.score for r in rows) / best if best else 1


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_related_articles(spark, data_root, name):
    folder = os.path.join(data_root, name)
    docs, _ = fold(duck(folder))
    texts = {
        i: Counter(t for f in ("title", "content") if isinstance(d.get(f), str) for t in terms(d[f])) for i, (_, d) in docs.items()
    }
    print(name, check_related(documents.docs_related(spark, folder).collect(), similarities(texts)))


def test_pairs_of_large_groups_meet_in_blocks(spark):
    rng = random.Random(6)
    groups = {g: {f"i{rng.randrange(90)}" for _ in range(rng.choice([1, 3, 80]))} for g in range(30)}
    rows = [(g, i, 1.0) for g, items in groups.items() for i in items for _ in range(rng.choice([1, 2]))]
    df = spark.createDataFrame([*rows, (None, "i1", 1.0), (1, None, 1.0)], "g int, i string, price double")
    want = Counter(pair for items in groups.values() for pair in combinations(sorted(items), 2))
    for block_items in (7, 256):
        found = pair_counts(df, "g", "i", block_items)
        assert {(r["first"], r.second): r.n for r in found.collect()} == want
    assert most_often_together(df.limit(0), "g", "i").count() == 0
