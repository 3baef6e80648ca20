"""Packing documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.encoding import WordEncoder
from kiln.llm.tables import batches_by_bytes, stored, whole_text

PIECES = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
)


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """The ids of each document and ``end_id``, cut into pieces of ``capacity`` ids; only the first may be shorter.

    Returns doc_id, piece (from 0), start (ids of the document before it), length and ids (little-endian unsigned
    32-bit).  NULL and empty texts are one piece that holds the end id.  Repeated rows are documents of their own.
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path)

        def rows():
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    some = batch.slice(at, 1000)
                    for doc_id, ids in zip(some["doc_id"].to_pylist(), encoder.encode(some["text"].to_pylist())):
                        ids += end
                        stops = range((len(ids) // 4 - 1) % capacity + 1, len(ids) // 4 + 1, capacity)
                        start = 0
                        for piece, stop in enumerate(stops):
                            yield doc_id, piece, start, stop - start, ids[4 * start : 4 * stop]
                            start = stop

        yield from batches_by_bytes(rows(), PIECES, lambda row: len(row[4]))

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(cut, schema)


def best_two_fit(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Plan full sequences for ``counts[length]`` pieces of each length: (lengths of a sequence, how many of it).

    Each sequence starts with the longest piece left and takes the longest that still fits, again and again.  Then
    its smallest piece gives way to two unplaced ones if they fill its place and the gap better.  A plan is used as
    often as its pieces last, so the number of plans depends on the capacity alone, not on the number of pieces.
    """
    left = counts.astype(np.int64).copy()
    capacity = len(left) - 1
    plans = []
    while left.any():
        free = left.copy()
        lengths: list[int] = []
        gap = capacity
        while gap and (fits := np.flatnonzero(free[: gap + 1])).size:
            lengths.append(int(fits[-1]))
            free[fits[-1]] -= 1
            gap -= int(fits[-1])
        if gap and len(lengths) > 1:
            room = gap + lengths[-1]
            have = np.flatnonzero(free[:room])
            # For each length the longest partner that fits; two of one length need two pieces.
            partner = np.searchsorted(have, room - have, side="right") - 1
            alone = (partner >= 0) & (have[partner] == have) & (free[have] < 2)
            partner = np.where(alone, partner - 1, partner)
            total = np.where(partner >= 0, have + have[partner], 0) if have.size else np.zeros(1, np.int64)
            if total.max() > lengths[-1]:
                one = int(total.argmax())
                lengths[-1:] = [int(have[one]), int(have[partner[one]])]
        used, needed = np.unique(lengths, return_counts=True)
        times = int((left[used] // needed).min())
        left[used] -= times * needed
        plans.append((lengths, times))
    return plans


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with sequence_id and offset: their place in sequences of at most ``capacity`` ids.

    ``pieces`` has a ``length`` column (1 to ``capacity``); all other columns are carried along.  Only the number of
    pieces of each length reaches the driver.  The pieces of a length are numbered within the blocks they were
    stored in, which spreads a length that very many share, and the number decides the place.
    """
    placed = ["sequence_id", "offset"]
    kept = [c for c in pieces.columns if c not in placed]
    blocks = stored(pieces.select(*kept, F.spark_partition_id().alias("_block")), "pieces")
    groups = blocks.groupBy("length", "_block").agg(F.count("*").alias("_n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in groups.groupBy("length").agg(F.sum("_n").alias("n")).collect():
        counts[row["length"]] = row["n"]

    starts, sequences, offsets = [], [], []
    taken = np.concatenate([[0], np.cumsum(counts)[:-1]])
    first = 0
    for lengths, times in best_two_fit(counts):
        for length, offset in zip(lengths, np.cumsum([0, *lengths])):
            starts.append(taken[length])
            sequences.append(first)
            offsets.append(offset)
            taken[length] += times
        first += times
    order = np.argsort(np.array(starts, np.int64), kind="stable")
    starts, sequences, offsets = (np.array(x, np.int64)[order] for x in (starts, sequences, offsets))

    def place(numbers: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(starts, numbers, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + numbers - starts[run], "offset": offsets[run]})

    # Numbers run over the lengths in order, over the blocks of a length, then over the pieces of a block.
    shorter = F.lit(np.concatenate([[0], np.cumsum(counts)[:-1]]).tolist())
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_block")) - F.col("_n")
    bases = groups.select("length", "_block", (before + F.get(shorter, F.col("length").cast("int"))).alias("_base"))
    within = F.row_number().over(Window.partitionBy("length", "_block").orderBy("length"))
    numbered = blocks.withColumn("_within", within).join(bases, ["length", "_block"])
    place = F.pandas_udf(place, "sequence_id long, offset long")
    return numbered.select(*kept, place(F.col("_base") + F.col("_within") - 1).alias("_at")).select(*kept, "_at.*")
