"""Token ids in compressed binary files: blocks of ids as byte planes, each compressed on its own.

A file holds the documents of one range of doc_id.  Its chunks come first, each the four byte planes of up to
``BLOCK_IDS`` ids; for vocabularies below 65,536 the two upper planes are all zero and take a few bytes.  Then follow
the document table (doc_id and number of ids) and the chunk index (ids and compressed bytes of every plane), both
zstandard-compressed, and a footer with their sizes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.encoding import WordEncoder
from kiln.llm.tables import batches_by_bytes, file_system, stored, whole_text

MAGIC = b"IDPLANE1"
BLOCK_IDS = 1 << 16
#: Numbers of the footer: bytes of the document table, bytes of the chunk index.
FOOTER = np.dtype("<i8")
#: A row of the chunk index: ids in the chunk, then the compressed bytes of its planes.
CHUNK = np.dtype([("ids", "<i8"), ("planes", "<i8", 4)])


class PlaneWriter:
    """Writes documents to an open binary stream, one block of ids in memory at a time."""

    def __init__(self, stream):
        self.stream, self.pack = stream, zstandard.ZstdCompressor(level=3).compress
        self.held = bytearray()
        self.docs: list[tuple[int, int]] = []
        self.chunks: list[tuple] = []

    def _flush(self, size: int) -> None:
        planes = np.frombuffer(bytes(self.held[:size]), np.uint8).reshape(-1, 4).T
        packed = [self.pack(np.ascontiguousarray(p)) for p in planes]
        self.stream.write(b"".join(packed))
        self.chunks.append((size // 4, tuple(map(len, packed))))
        del self.held[:size]

    def add(self, doc_id: int, ids: bytes) -> None:
        self.docs.append((doc_id, len(ids) // 4))
        self.held += ids
        while len(self.held) >= 4 * BLOCK_IDS:
            self._flush(4 * BLOCK_IDS)

    def finish(self) -> None:
        if self.held:
            self._flush(len(self.held))
        tables = [self.pack(np.array(self.docs, "<i8").tobytes()), self.pack(np.array(self.chunks, CHUNK).tobytes())]
        self.stream.write(b"".join(tables) + np.array([len(t) for t in tables], FOOTER).tobytes() + MAGIC)


def read_planes(source) -> Iterator[tuple[int, bytes]]:
    """(doc_id, ids) of every document of an open, seekable file, in order."""
    unpack = zstandard.ZstdDecompressor().decompress
    end = source.size() - len(MAGIC) - 16
    source.seek(end)
    footer = source.read(16 + len(MAGIC))
    if footer[16:] != MAGIC:
        raise ValueError("not a token file, or one that was cut off")
    docs_size, chunks_size = np.frombuffer(footer[:16], FOOTER)
    source.seek(end - int(docs_size + chunks_size))
    docs = np.frombuffer(unpack(source.read(int(docs_size))), "<i8").reshape(-1, 2)
    chunks = np.frombuffer(unpack(source.read(int(chunks_size))), CHUNK)
    source.seek(0)
    held, at, left = bytearray(), 0, iter(chunks)
    for doc_id, n in docs.tolist():
        while len(held) - at < 4 * n:
            del held[:at]
            at, chunk = 0, next(left)
            planes = [np.frombuffer(unpack(source.read(int(size))), np.uint8) for size in chunk["planes"]]
            held += np.stack(planes, axis=1).tobytes()
        yield doc_id, bytes(held[at : at + 4 * n])
        at += 4 * n


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str) -> DataFrame:
    """Encode whole texts, each followed by ``end_id``, into files in ascending doc_id order.

    Returns one row per file: file (their order), path, n_docs, n_tokens.  A repeated attempt of a task writes a file
    of its own; only those in the returned table count.  NULL and empty texts hold the end id alone.  Rows with the
    same doc_id are ordered by their text.
    """
    end = int(end_id).to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path)
        number = TaskContext.get().partitionId()
        path = f"{folder}/{number:06d}-{uuid.uuid4().hex}.ids"
        writer = stream = None
        n_tokens = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                if writer is None:
                    system, inner = file_system(path)
                    system.create_dir(inner.rpartition("/")[0], recursive=True)
                    stream = system.open_output_stream(inner)
                    writer = PlaneWriter(stream)
                some = batch.slice(at, 1000)
                for doc_id, ids in zip(some["doc_id"].to_pylist(), encoder.encode(some["text"].to_pylist())):
                    writer.add(doc_id, ids + end)
                    n_tokens += len(ids) // 4 + 1
        if writer is not None:
            writer.finish()
            stream.close()
            row = {"file": [number], "path": [path], "n_docs": [len(writer.docs)], "n_tokens": [n_tokens]}
            yield pa.RecordBatch.from_pydict(row)

    texts = docs.select("doc_id", whole_text().alias("text"))
    keys = ["doc_id", F.xxhash64("text"), "text"]
    ordered = texts.repartitionByRange(*keys[:2]).sortWithinPartitions(*keys)
    return stored(ordered.mapInArrow(write, "file long, path string, n_docs long, n_tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of the files that ``write_token_files`` returned: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before this one, over all files.
    """
    before = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    numbered = files.select("path", before.alias("start"), (F.row_number().over(Window.orderBy("file")) - 1).alias("n"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                    system, inner = file_system(path)
                    with system.open_input_file(inner) as source:
                        for doc_id, ids in read_planes(source):
                            yield doc_id, start, len(ids) // 4, ids
                            start += len(ids) // 4

        yield from batches_by_bytes(rows(), schema, lambda row: len(row[3]))

    spread = numbered.repartitionById(max(1, files.count()), F.col("n").cast("int"))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
