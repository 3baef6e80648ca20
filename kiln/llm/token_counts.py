"""Token counts of texts under a SentencePiece byte-pair model, without producing token ids."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.merges import SPACE, Merger, load_pieces, split_words
from kiln.llm.tables import whole_text


class MergeCounter:
    """Counts the tokens of texts: the symbols of each word less the merges that its pairs allow.

    Every word is merged once and its count remembered, until ``max_words`` words are held.  A character outside the
    vocabulary counts as its UTF-8 bytes.
    """

    def __init__(self, model_path: str, max_words: int = 1_000_000):
        self.merger = Merger(load_pieces(model_path)[0])
        self.max_words = max_words
        self.known: dict[str, int] = {}

    def _word(self, word: str) -> int:
        ranks, inner = self.merger.ranks, self.merger.inner
        # Each last mark that no piece joins to its neighbour is a token of its own.
        end = len(word)
        while end > 1 and word[end - 1] in ranks and word[end - 2 : end] not in inner:
            end -= 1
        stem = word[:end]
        if stem not in self.known:
            symbols = self.merger.merge(SPACE + stem)
            self.known[stem] = sum(1 if s in ranks else len(s.encode()) for s in symbols)
        return self.known[stem] + len(word) - end

    def count(self, texts: list[str]) -> list[int]:
        if len(self.known) > self.max_words:
            self.known.clear()
        out = []
        for text in texts:
            words = split_words(text)
            for word in set(words).difference(self.known):
                self.known[word] = self._word(word)
            out.append(sum(map(self.known.__getitem__, words)))
        return out


def with_token_counts(docs: DataFrame, model_path: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text; 0 for NULL and empty texts.

    A column called ``name`` is replaced; all others stay as they are.
    """

    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = MergeCounter(model_path)
        for texts in batches:
            yield pd.Series(counter.count(texts.tolist()), dtype="int64")

    return docs.withColumn(name, F.pandas_udf(counts, "long")(whole_text(text)))
