"""Exact deduplication of whole texts by Grace hashing."""

from __future__ import annotations

import hashlib
import pickle
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kiln.llm.tables import batches_by_bytes, file_system, stored, whole_text
from kiln.session import scratch_path

#: The characters that do not count when texts are compared: space, tab, line feed, vertical tab, form feed, return.
IGNORED_SPACE = " \t\n\x0b\x0c\r"
FANOUT = 16

CONTENTS = pa.schema(
    [("hash", pa.int64()), ("content", pa.binary()), ("n_chars", pa.int64()), ("doc_id", pa.int64()),
     ("n", pa.int64())]
)


class ContentTable:
    """An open-addressing table of distinct contents with the best document, the number and any payload of each.

    Slots are found by hash and probed one after the other; contents are equal only if all their bytes are.
    """

    def __init__(self, slots: int = 1024):
        self.slots: list[int | None] = [None] * slots
        self.rows: list[list] = []
        self.bytes = 0

    def _slot(self, hash_: int, content: bytes) -> int:
        at = hash_ % len(self.slots)
        while (found := self.slots[at]) is not None:
            row = self.rows[found]
            if row[0] == hash_ and row[1] == content:
                break
            at = (at + 1) % len(self.slots)
        return at

    def add(self, hash_: int, content: bytes, n_chars: int, doc_id: int, n: int, payload: tuple = ()) -> None:
        at = self._slot(hash_, content)
        found = self.slots[at]
        if found is not None:
            row = self.rows[found]
            # More characters win, then the smaller id; a missing id comes last.
            if (-n_chars, doc_id is None, doc_id or 0) < (-row[2], row[3] is None, row[3] or 0):
                row[2], row[3], row[5] = n_chars, doc_id, payload
            row[4] += n
            return
        self.slots[at] = len(self.rows)
        self.rows.append([hash_, content, n_chars, doc_id, n, payload])
        self.bytes += len(content) * (2 if payload else 1) + 200
        if 3 * len(self.rows) > 2 * len(self.slots):
            self.slots = [None] * (2 * len(self.slots))
            for i, row in enumerate(self.rows):
                at = row[0] % len(self.slots)
                while self.slots[at] is not None:
                    at = (at + 1) % len(self.slots)
                self.slots[at] = i


def grace_rows(rows: Iterable[tuple], folder: str, limit: int, level: int = 0) -> Iterator[list]:
    """One row per distinct content of ``rows``, holding at most about ``limit`` bytes of contents in memory.

    When the table is full, its rows and all further ones go to spill files by further digits of their hash, and each
    file is handled in the same way.  Files are removed as soon as they are read.
    """
    table = ContentTable()
    rows = iter(rows)
    for row in rows:
        table.add(*row)
        # At the last level all hashes in a file are equal, so it cannot be split again.
        if table.bytes > limit and len(table.rows) > 1 and FANOUT**level < 1 << 60:
            break
    else:
        yield from table.rows
        return
    system, inner = file_system(f"{folder}/{uuid.uuid4().hex}")
    system.create_dir(inner, recursive=True)
    names = [f"{inner}/{i}" for i in range(FANOUT)]
    files = [system.open_output_stream(name) for name in names]
    for source in (table.rows, rows):
        for row in source:
            # Each level takes the next four bits from the top.
            pickle.dump(tuple(row), files[(row[0] >> 60 - 4 * level) % FANOUT])
    table = None
    for file in files:
        file.close()

    def read(name: str) -> Iterator[tuple]:
        with system.open_input_file(name) as file:
            while file.tell() < file.size():
                yield pickle.load(file)

    for name in names:
        yield from grace_rows(read(name), folder, limit, level + 1)
        system.delete_file(name)
    system.delete_dir(inner)


def content_of(text: str) -> tuple[int, bytes]:
    """What is compared of a text, and its signed 64-bit hash."""
    content = text.encode().translate(None, IGNORED_SPACE.encode())
    return xxhash.xxh3_64_intdigest(content) - (1 << 63), content


def distinct_contents(docs: DataFrame, memory_bytes: int = 96 << 20) -> DataFrame:
    """One row per distinct text of ``doc_id, text`` (white space aside): text_sha256, keep_id and group_size.

    Copies within a task are merged before the shuffle, so a text that a third of all rows share arrives as one row
    per task.  The shuffle then partitions by hash, and a task whose distinct contents exceed ``memory_bytes``
    partitions on into spill files in the shared folder.
    """
    folder = scratch_path(docs.sparkSession, "spill")

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            table = ContentTable()
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                    table.add(*content_of(text), len(text), doc_id, 1)
                    if table.bytes > memory_bytes:
                        yield from (row[:5] for row in table.rows)
                        table = ContentTable()
            yield from (row[:5] for row in table.rows)

        yield from batches_by_bytes(rows(), CONTENTS, lambda row: len(row[1]))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        incoming = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        groups = (row[:5] for row in grace_rows(incoming, folder, memory_bytes))
        for some in batches_by_bytes(groups, CONTENTS, lambda row: len(row[1])):
            digests = [hashlib.sha256(content).hexdigest() for content in some["content"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests), some["doc_id"], some["n"]], ["text_sha256", "keep_id", "group_size"]
            )

    contents = docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        local, "hash long, content binary, n_chars long, doc_id long, n long"
    )
    return contents.repartition("hash").mapInArrow(merged, "text_sha256 string, keep_id long, group_size long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with text_sha256, keep_id, group_size and kept.

    Texts are equal when they are after deleting ``IGNORED_SPACE``; NULL counts as empty.  Of equal texts, the row
    with the most characters stays, then the smallest doc_id.  Of rows that repeat both text and doc_id, all bear the
    id that stays.  Columns with the four names are replaced.
    """
    added = ["text_sha256", "keep_id", "group_size", "kept"]
    kept = docs.select(*[c for c in docs.columns if c not in added])
    # Only texts with copies need their group; the others are groups of one.
    groups = stored(distinct_contents(docs).filter("group_size > 1"), "copies")
    digest = F.sha2(F.translate(whole_text(), IGNORED_SPACE, ""), 256)
    joined = kept.withColumn("text_sha256", digest).join(groups, "text_sha256", "left")
    alone = F.col("group_size").isNull()
    return joined.select(
        *kept.columns, "text_sha256", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | F.col("keep_id").eqNullSafe(F.col("doc_id"))).alias("kept"),
    )


def without_copies(docs: DataFrame, memory_bytes: int = 96 << 20) -> DataFrame:
    """The rows of ``docs`` that stay by the rule of ``exact_duplicates``; of wholly repeated rows, one.

    Whole rows take part in the Grace hashing, so the texts are shuffled once and nothing is joined.
    """
    names = docs.columns
    folder = scratch_path(docs.sparkSession, "spill")
    at_id, at_text = names.index("doc_id"), names.index("text")

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns[: len(names)])):
                text = row[at_text] or ""
                yield *content_of(text), len(text), row[at_id], 1, row

    def hashed(rows: Iterable[list], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        schema = schema.append(pa.field("hash", pa.int64())) if "hash" not in schema.names else schema
        yield from batches_by_bytes(((*row[5], row[0]) for row in rows), schema, lambda row: len(row[at_text] or ""))

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = ContentTable()
            for row in rows_of(iter([batch])):
                table.add(*row)
            yield from hashed(table.rows, batch.schema)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            yield from hashed(grace_rows(rows_of(chain([first], batches)), folder, memory_bytes), first.schema)

    # Names by position leave room for the hash beside columns of any name.
    plain = docs.toDF(*(f"c{i}" for i in range(len(names))))
    fields = StructType([*plain.schema.fields, StructField("hash", LongType())])
    dealt = plain.mapInArrow(local, fields).repartition("hash")
    return dealt.mapInArrow(merged, fields).drop("hash").toDF(*names)
