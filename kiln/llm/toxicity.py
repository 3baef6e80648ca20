"""Toxic documents and the sentences that make them so, learned from labels of whole documents."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.quality import labelled_sample
from kiln.llm.tables import stored, whole_text

#: Words, and the marks and line feeds that end a sentence.
PART = re.compile(r"\w+|[.!?\n]")
ENDS = frozenset(".!?\n")


def word_features(word: str) -> list[str]:
    """What a word is weighed by: itself and its first four and five characters, which inflected forms share."""
    return [word, *(f"{word[:n]}~" for n in (4, 5) if len(word) > n)]


def telling_features(labelled: DataFrame, most: int) -> list[str]:
    """The ``most`` features of ``text, label`` that occur in toxic documents most above chance, by 3 standard deviations
    at least.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                words = set(PART.findall(text.lower())).difference(ENDS)
                counts[label].update({f for word in words for f in word_features(word)})
        for label, found in counts.items():
            yield pd.DataFrame({"feature": list(found), "label": label, "docs": list(found.values())})

    counted = labelled.mapInPandas(count, "feature string, label int, docs long")
    n, toxic = F.sum("docs"), F.sum(F.col("docs") * F.col("label"))
    share = labelled.agg(F.avg("label")).first()[0]
    above = (toxic - n * share) / F.sqrt(n * share * (1 - share))
    best = counted.groupBy("feature").agg(above.alias("above")).filter("above >= 3")
    return [row["feature"] for row in best.orderBy(F.desc("above"), "feature").limit(most).collect()]


def sentence_features(labelled: DataFrame, features: list[str]) -> DataFrame:
    """Every document of ``text, label`` as its different sentences with any of the ``features``.

    ``used`` lists the places of the features, sentence after sentence, ``sizes`` how many are each sentence's, and
    ``times`` how often it occurs, so that a text of any length takes little room.
    """
    places = {feature: i for i, feature in enumerate(features)}

    def found(text: str) -> Counter:
        sentences, own = Counter(), []
        for part in (*PART.findall(text.lower()), "."):
            if part not in ENDS:
                own += [places[f] for f in word_features(part) if f in places]
            elif own:
                sentences[tuple(sorted(own))] += 1
                own = []
        return sentences

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [sorted(found(text).items()) for text in batch["text"]]
            yield pd.DataFrame({
                "label": batch["label"], "used": [[i for own, _ in row for i in own] for row in rows],
                "sizes": [[len(own) for own, _ in row] for row in rows], "times": [[n for _, n in row] for row in rows],
            })

    return labelled.mapInPandas(each, "label int, used array<int>, sizes array<int>, times array<int>")


def fit_sentences(labelled: DataFrame, features: int = 2000) -> SentenceModel | None:
    """The model learned from the whole texts of ``text, label`` (0 or 1); None unless both labels occur."""
    if labelled.select("label").distinct().count() < 2:
        return None
    best = telling_features(labelled, features)
    docs = sentence_features(labelled, best).orderBy("label", "used", "sizes", "times").toPandas()
    return SentenceModel().fit(best, docs)


class SentenceModel:
    """Multiple-instance learning: a document is toxic if any of its sentences is.

    A sentence's probability is the logistic function of a bias and the weights of its words.  The document's is the
    noisy-or of its sentences, 1 - prod(1 - p), and only the document's label enters the loss.  Sentences without
    weighed words say nothing and count once for the document, so a text is not toxic for being long.
    """

    def __init__(self, steps: int = 300, rate: float = 0.1, decay: float = 1e-4):
        self.steps, self.rate, self.decay = steps, rate, decay
        self.bias = -9.0
        self.weights: dict[str, float] = {}
        self.known: dict[str, float] = {}

    def fit(self, features: list[str], docs: pd.DataFrame) -> SentenceModel:
        """Learn the weights of ``features`` from labelled documents as ``sentence_features`` gives them."""
        n, labels = len(docs), docs["label"].to_numpy()
        # The first instance of each document is the bias alone; then come its sentences with weighed words.
        used, sizes, times = (np.concatenate([np.zeros(0, np.int64), *docs[c]]).astype(np.int64) for c in ("used", "sizes", "times"))
        owners = np.concatenate([np.arange(n), np.repeat(np.arange(n), docs["sizes"].map(len))])
        sentences = np.repeat(n + np.arange(len(sizes)), sizes)
        times = np.concatenate([np.ones(n, np.int64), times])
        w = np.zeros(len(features) + 1)
        w[-1] = self.bias
        moment, square = np.zeros_like(w), np.zeros_like(w)
        for step in range(1, self.steps + 1):
            z = np.clip(w[-1] + np.bincount(sentences, w[used], len(owners)), -30, 30)
            # The chance that no sentence is toxic is exp(-total).
            total = np.clip(np.bincount(owners, times * np.logaddexp(0, z), n), 1e-6, 30)
            slope = np.where(labels == 1, -1 / np.expm1(total), 1.0) / n
            back = slope[owners] * times / (1 + np.exp(-z))
            gradient = np.append(np.bincount(used, back[sentences], len(features)), back.sum())
            gradient[:-1] += self.decay * w[:-1]
            moment = 0.9 * moment + 0.1 * gradient
            square = 0.999 * square + 0.001 * gradient**2
            w -= self.rate * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        self.bias, self.weights = float(w[-1]), dict(zip(features, w[:-1].tolist()))
        return self

    def _weight(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in word_features(word))

    def score(self, text: str, limit: int = 1_000_000) -> tuple[float, list[tuple[float, int]]]:
        """The document's probability, and probability and position of the sentences likelier toxic than not."""
        parts = PART.findall(text.lower())
        if len(self.known) > limit:
            self.known.clear()
        for word in set(parts).difference(self.known):
            self.known[word] = 0.0 if word in ENDS else self._weight(word)
        weights = np.fromiter(map(self.known.__getitem__, parts), np.float64, len(parts))
        ends = np.fromiter((p in ENDS for p in parts), bool, len(parts))
        place = np.cumsum(ends) - ends
        told = np.flatnonzero(np.bincount(place, weights != 0))
        z = np.clip(self.bias + np.bincount(place, weights)[told], -30, 30) if len(told) else np.zeros(0)
        total = np.logaddexp(0, z).sum() + np.logaddexp(0, self.bias)
        return float(-np.expm1(-total)), [(float(1 / (1 + np.exp(-x))), int(i)) for x, i in zip(z, told) if x > 0]


def offending_sentences(text: str, found: list[tuple[float, int]]) -> list[dict]:
    """The text of the sentences at the positions that ``score`` found, with their probabilities."""
    if not found:
        return []
    sentences = re.split(r"(?<=[.!?\n])", text)
    return [{"sentence": sentences[i].strip(), "score": p} for p, i in found]


def toxicity_score(docs: DataFrame, labels: DataFrame, rows: int = 12_000) -> Column:
    """A column that scores the ``text`` of a table: a struct of score and offending.

    ``score`` is the probability that the document's ``toxic`` label is 1, ``offending`` lists its toxic sentences.
    The model learns from the whole texts of at most ``rows`` labelled documents of ``docs``.  NULL and empty texts get
    the score of a text without words.  Without labelled documents of both kinds every score is 0 and no sentence is
    listed.
    """
    known = labelled_sample(docs, labels, "toxic", rows).select("text", F.col("label").cast("int").alias("label"))
    model = fit_sentences(stored(known, "labelled"))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            scored = [model.score(t) if model else (0.0, []) for t in texts]
            offending = [offending_sentences(t, found) for t, (_, found) in zip(texts, scored)]
            yield pd.DataFrame({"score": [p for p, _ in scored], "offending": offending})

    return F.pandas_udf(score, "score double, offending array<struct<sentence string, score double>>")(whole_text())
