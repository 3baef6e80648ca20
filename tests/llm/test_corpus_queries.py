"""Every column of the corpus queries, worked out again in plain Python over the smallest tables."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from kiln.llm import queries

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_token_counts(spark, folder, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    found = by_id(queries.document_token_counts(spark, folder))
    for i, text in texts.items():
        n = len(library.encode(text))
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len(text.encode()), n, n > 4096)


@pytest.mark.parametrize("query,parts,left", [(queries.document_quality, 5, 0), (queries.document_toxicity, 4, 2)])
def test_scores(spark, folder, texts, query, parts, left):
    found = by_id(query(spark, folder))
    assert found.keys() == texts.keys()
    for i, r in found.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % parts == left)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)


def test_packed_sequences(spark, folder, texts):
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    pieces = {}
    for r in queries.packed_sequences(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append(r)
    total = 0
    for i, text in texts.items():
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [2], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        total += len(ids)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert all(r.length == 1024 for r in own[1:]) and (len(own) == 1 or len(ids) > 1024)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    placed = sorted((r.sequence_id, r.offset, r.length) for own in pieces.values() for r in own)
    sequences = {s for s, _, _ in placed}
    for (s, offset, length), (t, after, _) in zip(placed, placed[1:]):
        assert after == (offset + length if s == t else 0) and offset + length <= 1024
    assert len(sequences) <= total / 1024 * 1.03 + 1


def test_token_id_files(spark, folder, texts):
    library = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    found, start = by_id(queries.token_id_files(spark, folder)), 0
    for i in sorted(texts):
        ids = np.array(library.encode(texts[i], add_special_tokens=False).ids + [2], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_page_archives(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    found = by_id(queries.page_archives(spark, folder), "page_id")
    assert found.keys() == pages.keys()
    for i, html in pages.items():
        repeated = len(html) >= 100 and first[html] != i
        want = (len(html), hashlib.sha256(html).hexdigest(), "revisit" if repeated else "response", first[html] if repeated else None)
        assert (found[i].payload_bytes, found[i].payload_digest, found[i].record_type, found[i].refers_to) == want


def test_exact_copies(spark, folder, texts):
    groups = {}
    for i, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append(i)
    found = by_id(queries.exact_copies(spark, folder))
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i]), i))
        for i in ids:
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept) == (keep, len(ids), i == keep)
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_near_copies(spark, folder, texts):
    def mark(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {i: mark(text) for i, text in texts.items()}
    component = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            low = min(component[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 3)
            changed |= low < component[a]
            component[a] = min(low, component[a])
    found = by_id(queries.near_copies(spark, folder))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{marks[i]:016x}", component[i]) for i in marks}


def test_near_copy_vectors(spark, folder):
    found = by_id(queries.near_copy_vectors(spark, folder), "vec_id")
    vectors = {r.vec_id: np.array(r.embedding or [], float) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    own = {i: v / np.linalg.norm(v) for i, v in vectors.items() if v.size and np.isfinite(v).all() and v.any()}
    for i, r in found.items():
        links = [j for j, v in own.items() if i in own and j != i and len(v) == len(own[i]) and v @ own[i] >= 0.95]
        assert r.n_links == len(links) and r.kept == (r.component_id == i)
        assert all(found[j].component_id == r.component_id for j in links)
