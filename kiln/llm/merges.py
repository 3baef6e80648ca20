"""Byte-pair merging of SentencePiece models with a heap of candidate pairs over a linked list of symbols."""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

SPACE = "▁"
# Spaces and what follows them up to the next space. No piece holds a space after another character.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")


def load_pieces(model_path: str) -> tuple[dict[str, int], list[str]]:
    """The merge rank of every ordinary piece (0 merges first) and all pieces by id."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    ids = range(model.vocab_size())
    ordinary = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [model.id_to_piece(i) for i in ids]
    order = sorted(ordinary, key=lambda i: (-model.get_score(i), i))
    return {pieces[i]: rank for rank, i in enumerate(order)}, pieces


def split_words(text: str) -> list[str]:
    """The words that merge on their own, each without the first of the spaces before it."""
    if text and "  " not in text and SPACE not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return [w[1:] for w in WORD.findall(SPACE + text.replace(" ", SPACE))] if text else []


class Merger:
    """Merges words by the pieces of one model."""

    def __init__(self, ranks: dict[str, int]):
        self.ranks = ranks
        self.pieces = sorted(ranks, key=ranks.get)
        #: Neighbouring characters within any piece. Nothing merges across other neighbours.
        self.inner = {piece[i : i + 2] for piece in ranks for i in range(len(piece) - 1)}

    def merge(self, word: str, skips=None) -> list[str]:
        """The symbols left when no adjacent pair of ``word`` can be merged any more.

        The pair of lowest rank is popped first, the leftmost of equals.  ``skips(rank, position)`` may refuse a
        popped candidate, which then stays apart unless a neighbouring merge proposes a new pair.
        """
        rank_of, pieces, end = self.ranks.get, self.pieces, len(word)
        symbols = list(word)
        after = list(range(1, end + 1))
        before = list(range(-1, end))
        # A candidate is one number: its rank, then the position of its left symbol.
        heap = [r * end + i for i in range(end - 1) if (r := rank_of(word[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            rank, i = divmod(heappop(heap), end)
            j = after[i]
            pair = pieces[rank]
            if not symbols[i] or j == end or symbols[i] + symbols[j] != pair or (skips is not None and skips(rank, i)):
                continue
            symbols[i], symbols[j] = pair, ""
            k = after[i] = after[j]
            if k < end:
                before[k] = i
                if (r := rank_of(pair + symbols[k])) is not None:
                    heappush(heap, r * end + i)
            h = before[i]
            if h >= 0 and (r := rank_of(symbols[h] + pair)) is not None:
                heappush(heap, r * end + h)
        return [s for s in symbols if s]
