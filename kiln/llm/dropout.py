"""SentencePiece encoding with merge dropout: varied segmentations of the same text that decode to it exactly."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.hashes import STEP, mixed
from kiln.llm.merges import SPACE, Merger, load_pieces
from kiln.llm.tables import whole_text

# Stands for a "▁" of the text itself while its word is merged; no valid text holds a lone surrogate.
OWN_MARK = "\udc00"


class PairTable:
    """The rank of the piece that two neighbouring pieces make, for many pairs at once; ``none`` if they make none."""

    def __init__(self, ranks: dict[str, int]):
        self.none = len(ranks)
        pairs = {}
        for piece, rank in ranks.items():
            for cut in range(1, len(piece)):
                left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.bits = np.uint64(64 - max(4, (8 * len(pairs)).bit_length()))
        slots = 1 << (64 - int(self.bits))
        self.keys = np.full(slots, -1, np.int64)
        self.values = np.full(slots, self.none, np.int32)
        keys = np.fromiter(pairs.keys(), np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        at = self._slot(keys)
        while keys.size:
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[free]
            placed = self.keys[at] == keys
            self.values[at[placed]] = values[placed]
            keys, values, at = keys[~placed], values[~placed], (at[~placed] + 1) % slots

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * STEP) >> self.bits).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = self._slot(keys)
        found = self.keys[at]
        out = np.where(found == keys, self.values[at], np.int32(self.none))
        # What else lies in a slot may have pushed the pair to the next ones.
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while open_.size:
            at[open_] = (at[open_] + 1) % len(self.keys)
            found = self.keys[at[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[at[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out


class DropoutEncoder:
    """Encodes texts with each candidate merge skipped at ``rate``.

    A hash of the seed, the key of the text, the place of the candidate in it and the piece that it would make decides,
    so every occurrence of a word is cut anew and the same seed and key give the same ids on any machine.  A rate of
    0 gives the usual segmentation.

    The words of many texts are merged side by side: each step pops the lowest candidate of every word's agenda.
    Words over ``side_by_side`` characters (62 at most) have an agenda of their own, a heap; both cut alike.
    """

    def __init__(self, model_path: str, rate: float, seed: int, side_by_side: int = 62):
        ranks, pieces = load_pieces(model_path)
        self.merger, self.pairs = Merger(ranks), PairTable(ranks)
        self.rate, self.seed, self.side_by_side = rate, seed, side_by_side
        ids = {piece: i for i, piece in enumerate(pieces)}
        self.byte_ids = np.array([ids[f"<0x{b:02X}>"] for b in range(256)], np.uint32)
        self.ids = np.array([ids[piece] for piece in self.merger.pieces], np.uint32)
        self.texts = [
            bytes([int(p[3:5], 16)]) if p[:3] == "<0x" and p[5:] == ">" else p.replace(SPACE, " ").encode()
            for p in pieces
        ]
        self.none = self.pairs.none
        #: The piece of every character, or ``none``.
        self.letters = np.full(0x110000, self.none, np.int32)
        for piece, rank in ranks.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = rank

    def _skipped(self, keys: np.ndarray, places: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        candidates = (places.astype(np.uint64) << np.uint64(24)) + ranks.astype(np.uint64)
        return (mixed(keys + candidates * STEP) >> np.uint64(11)) * 2.0**-53 < self.rate

    def _side_by_side(self, letters: np.ndarray, keys: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Merge the words in the columns of ``letters``; each symbol is left at its first row, -1 at the others.

        The last row is never part of a word.  It stands for what lies before and after one.
        """
        rows, n = letters.shape
        symbols = letters.ravel()
        row = np.arange(rows, dtype=np.int32)[:, None]
        after = np.repeat(np.minimum(row + 1, rows - 1), n, axis=1).ravel()
        before = np.repeat(np.where(row > 0, row - 1, rows - 1), n, axis=1).ravel()
        # A candidate is one number: its rank, then the row of its left symbol.
        agenda = np.full((rows, n), self.none * 64, np.int32)
        agenda[:-1] = self.pairs.ranks(symbols[:-n], symbols[n:]).reshape(rows - 1, n) * 64 + row[:-1]
        flat, none = agenda.ravel(), self.none * 64
        while True:
            best = agenda.min(axis=0)
            word = np.flatnonzero(best < none)
            if not word.size:
                return letters
            rank, i = np.divmod(best[word], 64)
            at = i * n + word
            if self.rate:
                skipped = self._skipped(keys[word], places[word] + i, rank)
                flat[at[skipped]] = none
                word, rank, i, at = (x[~skipped] for x in (word, rank, i, at))
            second = after[at] * n + word
            k = after[second]
            third = k * n + word
            symbols[at], symbols[second] = rank, -1
            flat[second] = none
            after[at], before[third] = k, i
            flat[at] = self.pairs.ranks(rank, symbols[third]) * 64 + i
            h = before[at]
            first = h * n + word
            flat[first] = self.pairs.ranks(symbols[first], rank) * 64 + h

    def _alone(self, letters: np.ndarray, key: np.uint64, place: int) -> list[int]:
        """Merge one long word with a heap; ``none`` stands for each character outside the vocabulary."""
        key, place = np.array([key]), np.array([place])

        def skips(rank: int, position: int) -> bool:
            return bool(self.rate and self._skipped(key, place + position, np.array([rank]))[0])

        # A private character that no piece holds stands for all that are outside the vocabulary.
        word = "".join(self.merger.pieces[x] if x < self.none else OWN_MARK for x in letters.tolist())
        return [self.merger.ranks.get(s, self.none) for s in self.merger.merge(word, skips)]

    def encode(self, texts: list[str], keys: list[int]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for the empty text."""
        marked = [SPACE + t.replace(SPACE, OWN_MARK).replace(" ", SPACE) if t else "" for t in texts]
        points = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        stops = np.cumsum([len(t) for t in marked])
        firsts = np.concatenate([[0], stops[:-1]])
        # A word is a run of spaces and what follows up to the next space. No piece reaches over its ends.
        spaces = points == ord(SPACE)
        begins = spaces & ~np.concatenate([[False], spaces[:-1]])
        begins[firsts[firsts < stops]] = True
        starts = np.flatnonzero(begins)
        lengths = np.diff(starts, append=len(points))
        owner = np.searchsorted(stops, starts, side="right")
        seeds = mixed(np.array([k % (1 << 64) for k in keys], np.uint64) ^ mixed(np.array([self.seed % (1 << 64)], np.uint64)))
        word_keys, places = seeds[owner], starts - firsts[owner]

        letters = self.letters[points]
        merged = np.full(len(points), -1, np.int32)
        widths = [0, *(w for w in (4, 6, 8, 10, 12, 16, 24, 40) if w < self.side_by_side), self.side_by_side]
        padded = np.concatenate([letters, np.full(64, self.none, np.int32)])
        for low, high in pairwise(widths):
            some = np.flatnonzero((lengths > low) & (lengths <= high))
            if some.size:
                row = np.arange(high + 1)[:, None]
                inside = row < lengths[some]
                found = np.where(inside, padded[starts[some] + row], np.int32(self.none))
                found = self._side_by_side(found, word_keys[some], places[some])
                merged[(starts[some] + row)[inside]] = found[inside]
        for word in np.flatnonzero(lengths > self.side_by_side).tolist():
            at = starts[word]
            for symbol in self._alone(letters[at : at + lengths[word]], word_keys[word], places[word]):
                merged[at] = symbol
                at += len(self.merger.pieces[symbol]) if symbol < self.none else 1

        kept = np.flatnonzero(merged >= 0)
        symbols = merged[kept]
        ids = self.ids[np.minimum(symbols, self.none - 1)]
        ends = np.searchsorted(kept, stops)
        if (symbols == self.none).any():
            # Characters outside the vocabulary are written as the bytes of their UTF-8 form.
            odd = np.flatnonzero(symbols == self.none)
            forms = [chr(p).replace(OWN_MARK, SPACE).encode() for p in points[kept[odd]].tolist()]
            times = np.ones(len(symbols), np.int64)
            times[odd] = [len(f) for f in forms]
            after = np.cumsum(times)
            ids = np.repeat(ids, times)
            runs = after[odd] - times[odd]
            inner = np.arange(times[odd].sum()) - np.repeat(np.cumsum(times[odd]) - times[odd], times[odd])
            ids[np.repeat(runs, times[odd]) + inner] = self.byte_ids[np.frombuffer(b"".join(forms), np.uint8)]
            ends = np.concatenate([[0], after])[ends]
        return [ids[a:b].tobytes() for a, b in pairwise([0, *ends.tolist()])]

    def decode(self, ids: bytes) -> str:
        """The text of the ids that ``encode`` gave."""
        return b"".join(map(self.texts.__getitem__, memoryview(ids).cast("I"))).decode()[1:]


@lru_cache(maxsize=1)
def shared_encoder(model_path: str, rate: float, seed: int) -> DropoutEncoder:
    """The encoder of this Python worker, set up once for all tasks that the worker runs."""
    return DropoutEncoder(model_path, rate, seed)


def encode_with_dropout(
    docs: DataFrame, model_path: str, rate: float = 0.1, seed: int = 1, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``docs`` with ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded``, the text read back from them.

    Equal texts are cut differently under different ids.  NULL and empty texts have no ids and decode to the empty
    text.  Columns with these two names are replaced.
    """

    def encoded(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(model_path, rate, seed)
        for texts, keys in batches:
            # Some texts at a time: about a million characters, or one text.
            cuts = np.flatnonzero(np.diff(texts.str.len().cumsum() // 1_000_000, prepend=0)).tolist()
            ids = []
            for a, b in pairwise(sorted({0, *cuts, len(texts)})):
                ids += encoder.encode(texts[a:b].tolist(), keys[a:b].tolist())
            yield pd.DataFrame({"ids": ids, "decoded": [encoder.decode(i) for i in ids]})

    both = F.pandas_udf(encoded, "ids binary, decoded string")(whole_text(text), F.xxhash64(doc_id, text))
    kept = [c for c in docs.columns if c not in ("ids", "decoded")]
    return docs.select(*kept, both.alias("_encoded")).select(*kept, "_encoded.ids", "_encoded.decoded")
