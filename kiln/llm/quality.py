"""Text quality: random-indexing word vectors pooled per document, scored by a small neural network."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.tables import whole_text

TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Words share this many vectors by hash, so the table of vectors has one size for any corpus.
BUCKETS = 1 << 13
DIMENSIONS = 32
#: Neighbours on each side that a word's vector gathers.
WINDOW = 2


class Words:
    """Hash buckets of the words of a text, remembered for up to ``limit`` different words."""

    def __init__(self, limit: int = 1_000_000):
        self.limit = limit
        self.known: dict[str, int] = {}

    def buckets(self, text: str) -> np.ndarray:
        words = TOKEN.findall(text.lower())
        if len(self.known) > self.limit:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = zlib.crc32(word.encode()) % BUCKETS
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


def index_vectors(seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Two dimensions and their signs for every bucket: the sparse random vector that marks a word in its contexts."""
    rng = np.random.default_rng(seed)
    places = np.stack([rng.integers(0, DIMENSIONS // 2, BUCKETS), rng.integers(DIMENSIONS // 2, DIMENSIONS, BUCKETS)], 1)
    return places, rng.choice([-1.0, 1.0], (BUCKETS, 2))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vector of every bucket: the sum of the index vectors around its words in the whole corpus, at length 1.

    Each task adds up its own documents and the sums are merged in a tree; all of them are tables of
    ``BUCKETS`` x ``DIMENSIONS`` numbers, 1 MB, which is little beside the input of a task.
    """

    def gather(rows: Iterator) -> Iterator[np.ndarray]:
        words, (places, signs) = Words(), index_vectors()
        sums = np.zeros(BUCKETS * DIMENSIONS)
        for row in rows:
            ids = words.buckets(row.text)
            for step in range(1, WINDOW + 1):
                for here, there in ((ids[:-step], ids[step:]), (ids[step:], ids[:-step])):
                    for i in range(2):
                        at = here * DIMENSIONS + places[there, i]
                        np.add.at(sums, at, signs[there, i])
        yield sums.astype(np.float32)

    tables = docs.select(whole_text().alias("text")).rdd.mapPartitions(gather)
    sums = tables.treeAggregate(np.zeros(BUCKETS * DIMENSIONS, np.float32), np.add, np.add).reshape(BUCKETS, DIMENSIONS)
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


def pooled(buckets: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """One vector per document: means over all words and over different words, spread, and shares of repeated words."""
    n = len(buckets)
    if not n:
        return np.zeros(3 * DIMENSIONS + 3, np.float32)
    counts = np.bincount(buckets, minlength=0)
    distinct = np.flatnonzero(counts)
    own, weights = vectors[distinct], counts[distinct] / n
    mean = weights @ own
    spread = np.sqrt(np.maximum(weights @ own**2 - mean**2, 0))
    repeats = float((buckets[1:] == buckets[:-1]).mean()) if n > 1 else 0.0
    extra = [np.log1p(n) / 10, len(distinct) / n, repeats]
    return np.concatenate([mean, own.mean(axis=0), spread, extra]).astype(np.float32)


class Network:
    """Two dense layers trained with Adam on log loss, and a temperature that calibrates the probabilities."""

    def __init__(self, hidden: int = 32, steps: int = 3000, batch: int = 256, rate: float = 3e-3, decay: float = 1e-4):
        self.hidden, self.steps, self.batch, self.rate, self.decay = hidden, steps, batch, rate, decay
        self.temperature = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.maximum((x - self.center) / self.scale @ self.w[0] + self.w[1], 0) @ self.w[2] + self.w[3]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))

    def fit(self, x: np.ndarray, y: np.ndarray, seed: int = 0) -> Network:
        """Train on four fifths of the rows; the rest set the temperature."""
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(x))
        held, own = order[: len(x) // 5], order[len(x) // 5 :]
        self.center, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        self.w = [
            rng.standard_normal((x.shape[1], self.hidden)) * np.sqrt(2 / x.shape[1]), np.zeros(self.hidden),
            rng.standard_normal(self.hidden) * np.sqrt(2 / self.hidden), np.zeros(1),
        ]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.w]
        for step in range(1, self.steps + 1):
            rows = own[rng.integers(0, len(own), self.batch)]
            z = (x[rows] - self.center) / self.scale
            inner = np.maximum(z @ self.w[0] + self.w[1], 0)
            wrong = (1 / (1 + np.exp(-np.clip(inner @ self.w[2] + self.w[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(wrong, self.w[2]) * (inner > 0)
            slopes = [z.T @ back + self.decay * self.w[0], back.sum(0), inner.T @ wrong, wrong.sum(keepdims=True)]
            for w, slope, moment in zip(self.w, slopes, moments):
                moment[0] = 0.9 * moment[0] + 0.1 * slope
                moment[1] = 0.999 * moment[1] + 0.001 * slope**2
                w -= self.rate * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8)
        if len(held):
            logits, truth = self.logits(x[held]), y[held]
            tried = np.geomspace(0.1, 10, 81)
            loss = [np.mean(np.logaddexp(0, logits / t) - truth * logits / t) for t in tried]
            self.temperature = float(tried[int(np.argmin(loss))])
        return self


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text, label`` (0 or 1) of the documents of at most ``rows`` labelled ids, chosen by hash of the id."""
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", whole_text().alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")


def quality_score(docs: DataFrame, labels: DataFrame, rows: int = 12_000) -> Column:
    """A column that scores the ``text`` of a table: the probability that its ``quality`` label is 1.

    Word vectors come from all of ``docs``, the network from at most ``rows`` labelled ones.  NULL and empty texts get
    the score of a text without words.  With fewer than ten labelled documents every score is 0.5.
    """
    vectors = word_vectors(docs).astype(np.float32)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Words()
        for batch in batches:
            rows = [pooled(words.buckets(text), vectors) for text in batch["text"]]
            yield pd.DataFrame({"x": rows, "y": batch["label"].astype("float64")})

    fitted = labelled_sample(docs, labels, "quality", rows).mapInPandas(features, "x array<float>, y double").toPandas()
    fitted = fitted.sort_values(["y", "x"], key=lambda c: c.map(np.sum), ignore_index=True)
    network = Network().fit(np.stack(fitted["x"]), fitted["y"].to_numpy()) if len(fitted) >= 10 else None

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = Words()
        for texts in batches:
            if network is None:
                yield pd.Series(np.full(len(texts), 0.5))
            else:
                yield pd.Series(network.probabilities(np.stack([pooled(words.buckets(t), vectors) for t in texts])))

    return F.pandas_udf(score, "double")(whole_text())
