"""Corpus operators against the libraries, brute force and round trips, on small made-up texts."""

import io
import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from kiln.llm import dropout, exact, packing, simhash, token_counts, token_files, toxicity, warc
from kiln.llm.components import components
from kiln.llm.encoding import WordEncoder
from kiln.llm.quality import Network

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")

# Made up for the tests: empty, white space of all kinds, special strings, marks, scripts and long runs.
TEXTS = [
    "", " ", "   ", "a  b", " a", "a ", "x<|endoftext|> y", "é́ ́x", "don't can 't  's\n's", "a\tb c　d  e\x85f \x1c g",
    "１２ 三四 五", "A\nB C\n", "\nA B", "\r\n x\r\ny", "▁", "▁▁a", "a▁ b", "x</s><s> <unk> <0x0A>", "\x00a b", "😀😀 漢字",
    "a" * 300, " " * 40 + "x", "The cat, the dog. THE END!!", "aaaa aaa aa a", "7" * 5000, "的" * 5000, "0123456789" * 300,
]
SCHEMA = "doc_id long, text string, score string"


def table(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "own") for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_equals_library(name):
    path = os.path.join(FOLDER, name)
    library = Tokenizer.from_file(path)
    for _ in range(2):
        for text, ids in zip(TEXTS, WordEncoder(path).encode(TEXTS)):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_merge_counts_equal_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    docs = table(spark, [*TEXTS, None])
    for row in token_counts.with_token_counts(docs, PIECES).collect():
        assert row.n_tokens == len(library.encode(row.text or "")), row.text


def test_dropout_is_lossless_varied_and_repeatable():
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    usual = [t for t in TEXTS if "▁" not in t]
    plain = dropout.DropoutEncoder(PIECES, 0, 1).encode(usual, [0] * len(usual))
    assert [memoryview(ids).cast("I").tolist() for ids in plain] == [library.encode(t) for t in usual]
    text = "several ordinary sentences about encoding words in different ways " * 5
    seen = {dropout.DropoutEncoder(PIECES, 0.2, seed).encode([text], [7])[0] for seed in (1, 2, 3, 1)}
    assert len(seen) == 3
    encoder = dropout.DropoutEncoder(PIECES, 0.3, 9)
    keys = list(range(len(TEXTS)))
    together = encoder.encode(TEXTS, keys)
    assert [encoder.decode(ids) for ids in together] == TEXTS
    assert together == [encoder.encode([t], [k])[0] for t, k in zip(TEXTS, keys)]
    # Words merged side by side and words with a heap of their own are cut alike.
    assert together == dropout.DropoutEncoder(PIECES, 0.3, 9, side_by_side=3).encode(TEXTS, keys)


def test_dropout_varies_every_occurrence(spark):
    encoder = dropout.DropoutEncoder(PIECES, 0.1, 1)
    word = " segmentation"
    ids = encoder.encode([word[1:] + word * 4999], [3])[0]
    usual = dropout.DropoutEncoder(PIECES, 0, 1).encode([word[1:]], [0])[0]
    merges = len(word) - len(usual) // 4
    cuts, start = [], 0
    values = memoryview(ids).cast("I")
    for stop in range(1, len(values) + 1):
        if stop == len(values) or encoder.texts[values[stop]].startswith(b" "):
            cuts.append(values[start:stop].tobytes())
            start = stop
    assert len(cuts) == 5000 and len(set(cuts)) > 10
    # Some skipped merges are made up for by others, so at least the untouched share keeps the usual ids.
    assert 0.9**merges - 0.03 < cuts.count(usual) / 5000 < 0.9
    docs = spark.createDataFrame([(i, "several ordinary sentences about words " * 3) for i in range(9)], "doc_id long, text string")
    rows = dropout.encode_with_dropout(docs, PIECES, rate=0.1, seed=1).collect()
    assert len({bytes(r.ids) for r in rows}) > 5 and all(r.decoded == r.text for r in rows)


def test_packing_places_every_piece_once(spark):
    rng = random.Random(3)
    texts = [None, *TEXTS, *(" ".join(["word"] * rng.randrange(1, 90)) for _ in range(300))]
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    docs = table(spark, texts).union(table(spark, texts[:5]))
    rows = packing.pack_pieces(packing.token_pieces(docs, path, 2, 64), 64).toPandas()
    assert rows.groupby("doc_id").size().min() >= 1
    full = rows[rows.piece > 0]
    assert (full.length == 64).all()
    assert (rows.ids.map(len) == 4 * rows.length).all()
    rows = rows.sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (ends - rows.length == rows.offset).all() and ends.max() <= 64
    assert rows.sequence_id.nunique() <= 1.02 * rows.length.sum() / 64 + 1


def test_packing_swaps_the_smallest_for_two():
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = 1, 1, 2
    # 6 and 3 leave a gap of 1; 2 and 2 fill the place of 3 and the gap.
    assert packing.best_two_fit(counts) == [([6, 2, 2], 1), ([3], 1)]


def test_packing_empty_table(spark):
    pieces = packing.token_pieces(table(spark, []), os.path.join(FOLDER, "byte_bpe_50k.json"), 2, 64)
    assert packing.pack_pieces(pieces, 64).count() == 0


def test_token_files_round_trip(spark, tmp_path):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = table(spark, [*TEXTS, None, "long text " * 50_000]).repartition(3)
    rows = token_files.read_token_files(token_files.write_token_files(docs, path, 2, str(tmp_path))).orderBy("start").collect()
    assert [r.doc_id for r in rows] == list(range(len(TEXTS) + 2))
    start = 0
    for row, text in zip(rows, [*TEXTS, None, "long text " * 50_000]):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_archives_round_trip(spark, tmp_path):
    # Payloads made up to look like record heads, and one over several chunks.
    tricky = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 5
    html = ["", None, "short", "short", tricky, "é" * 80, "é" * 80, tricky, "x" * (3 << 20)]
    pages = spark.createDataFrame([(9 - i, "http://a.test/ b\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    rows = warc.archive_pages(pages, str(tmp_path)).filter("last").toPandas().set_index("record_id")
    assert rows.record_type.value_counts().to_dict() == {"response": 7, "revisit": 2}
    assert (rows.refers_to[5], rows.refers_to[4 + 1]) == (2, 2) and rows.refers_to[4] == 3
    assert rows.chunk[1] == 2 and rows.payload_bytes[1] == 3 << 20
    own = rows[rows.record_type == "response"]
    assert (own.digest_so_far == own.payload_digest).all()


def test_cut_off_archive_fails():
    head = b"WARC/1.1\r\nWARC-Record-ID: " + warc._urn(1).encode() + b"\r\nWARC-Type: response\r\nX-Payload-Length: 9\r\n"
    head += b"WARC-Payload-Digest: sha256:0\r\nContent-Length: 9\r\n\r\n"
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(head + b"1234")))


COPIES = ["a b", "ab", " a\tb ", None, "", "\n", "c", "a b", "ab"]


def test_exact_duplicates(spark):
    rows = {r.doc_id: r for r in exact.exact_duplicates(table(spark, COPIES).repartition(3)).collect()}
    assert [rows[i].keep_id for i in range(9)] == [2, 2, 2, 5, 5, 5, 6, 7, 2]
    assert [rows[i].group_size for i in range(9)] == [4, 4, 4, 3, 3, 3, 1, 1, 4]
    assert {i for i in rows if rows[i].kept} == {2, 5, 6, 7}
    kept = exact.without_copies(table(spark, COPIES).union(table(spark, COPIES)))
    assert kept.columns == ["doc_id", "text", "score"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 6, 7]
    assert exact.without_copies(table(spark, [])).count() == 0


def test_grace_hashing_spills_and_compares_contents(tmp_path):
    rng = random.Random(1)
    # Every hash serves many contents, so only their bytes tell them apart.
    rows = [(rng.choice([5, -7, 1 << 61]), b"%d" % rng.randrange(300), 1, i, 1) for i in range(3000)]
    found = {(r[0], r[1]): (r[3], r[4]) for r in exact.grace_rows(rows, str(tmp_path), limit=5_000)}
    for key in {r[:2] for r in rows}:
        own = [r[3] for r in rows if r[:2] == key]
        assert found.pop(key) == (min(own), len(own))
    assert not found and not list(tmp_path.iterdir())


def brute_components(values, radius):
    label = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= radius and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_fingerprint_links_equal_brute_force(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(300):
        values.append(rng.choice(values) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))))
    values = list(dict.fromkeys(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    marks = spark.createDataFrame(list(enumerate(signed)), "id long, fingerprint long")
    found = {r.node: r.component for r in components(simhash.near_links(marks, 3)).collect()}
    assert [found.get(i, i) for i in range(len(values))] == brute_components(values, 3)


def test_fingerprints(spark):
    one = xxhash.xxh64_intdigest("ab c é", 42)
    assert simhash.fingerprint(" AB\tc\x0bé ", 3) % (1 << 64) == one
    assert simhash.fingerprint(" \n", 3) == 0
    docs = table(spark, ["same old text", None, "", "Same  OLD text", "other words here now"])
    assert [r.component_id for r in simhash.near_duplicates(docs).orderBy("doc_id").collect()] == [0, 1, 1, 0, 4]
    named = docs.selectExpr("struct(doc_id > 2 as late, concat('d', doc_id) as name) as doc_id", "text")
    found = simhash.near_duplicates(named).orderBy("doc_id").collect()
    assert [r.component_id.name for r in found] == ["d0", "d1", "d1", "d0", "d4"]


def test_network_learns_and_is_calibrated():
    rng = np.random.default_rng(0)
    x = rng.standard_normal((4000, 4)).astype(np.float32)
    y = (rng.random(4000) < 1 / (1 + np.exp(-3 * x[:, 0] * x[:, 1]))).astype(float)
    p = Network(steps=1500).fit(x[:3000], y[:3000]).probabilities(x[3000:])
    assert ((p > 0.5) == y[3000:]).mean() > 0.75
    assert abs(p.mean() - y[3000:].mean()) < 0.05


def test_toxicity_finds_the_sentence(spark):
    # Made-up sentences; "grumble" stands for the offence.
    rng = random.Random(2)
    calm = ["The sky is blue today.", "We walked home!", "Is it late?", "Rivers run down to the sea.", "Bread is baked early."]
    texts, labels = [], []
    for i in range(400):
        parts = rng.choices(calm, k=rng.randrange(1, 12))
        labels.append(i % 4 == 0)
        if labels[-1]:
            parts.insert(rng.randrange(len(parts) + 1), f"You are a grumbl{rng.choice(['e', 'er', 'ing'])}.")
        texts.append(" ".join(parts))
    # Long documents teach as much as short ones.
    texts[0] = "Bread is baked early. " * 20_000 + "You are a grumbler."
    labelled = spark.createDataFrame([(t, int(y)) for t, y in zip(texts[:300], labels)], "text string, label int")
    model = toxicity.fit_sentences(labelled)
    assert all((model.score(t)[0] >= 0.3) == y for t, y in zip(texts[300:], labels[300:]))
    text = "We walked home! You are a grumbler. " + "The sky is blue today. " * 500
    score, found = model.score(text)
    assert score > 0.5 and [s["sentence"] for s in toxicity.offending_sentences(text, found)] == ["You are a grumbler."]
    assert model.score("The sky is blue today. " * 5000)[0] < 0.3 and model.score("")[0] < 0.3


def test_toxicity_sentences_of_long_texts(spark):
    # Made-up words stand for features.
    rows = [("bad sky. BAD sky! ok\nbad bad", 1), ("bad sky. " * 30_000, 1), ("", 0), ("sky", 0)]
    found = toxicity.sentence_features(spark.createDataFrame(rows, "text string, label int"), ["bad", "ok"]).collect()
    assert [(r.label, r.used, r.sizes, r.times) for r in found] == [
        (1, [0, 0, 0, 1], [1, 2, 1], [2, 1, 1]), (1, [0], [1], [30_000]), (0, [], [], []), (0, [], [], [])
    ]
    assert toxicity.fit_sentences(spark.createDataFrame(rows[:2], "text string, label int")) is None
