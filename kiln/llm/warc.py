"""Web archives: pages written as WARC records and read back as rows of payload chunks."""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.tables import batches_by_bytes, file_system, stored, whole_text

CHUNK_BYTES = 1 << 20
DATE = "2026-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 100

RECORDS = "record_id long, uri string, record_type string, refers_to long, payload_bytes long, payload_digest string"
CHUNKS = pa.schema(
    [("record_id", pa.int64()), ("uri", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("chunk", pa.int32()), ("data", pa.binary()),
     ("digest_so_far", pa.string()), ("last", pa.bool_())]
)


def _urn(record_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=record_id & (1 << 128) - 1)}>"


def _number(urn: str | None) -> int | None:
    """The record number in a ``_urn``; negative numbers are kept in two's complement."""
    if urn is None:
        return None
    number = uuid.UUID(urn.strip("<>").removeprefix("urn:uuid:")).int
    return number - (1 << 128) if number >> 127 else number


def mark_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``record_id, uri, payload`` with the fields of ``RECORDS``.

    Of records with equal payloads of at least ``min_bytes``, the smallest record_id is the response and the others
    revisit it.  Payload copies meet as digests only, counted per task first; the payloads are not grouped.
    """
    described = pages.select(
        "record_id", "uri", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    large = described.filter(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
    repeated = large.agg(F.min("record_id").alias("_first"), F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    revisit = F.col("_first") < F.col("record_id")
    # A table of its own has a known size: Spark then broadcasts it or splits the join's hot digests.
    return described.join(stored(repeated, "responses"), "payload_digest", "left").select(
        "record_id", "uri", F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("_first")).alias("refers_to"), "payload_bytes", "payload_digest",
        F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"),
    )


def _write_record(stream, row: dict) -> None:
    """One record as its own gzip member; the payload is compressed chunk by chunk."""
    payload = memoryview(row["payload"] or b"")
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": _urn(row["record_id"]),
        "WARC-Date": DATE,
        "WARC-Target-URI": "".join((row["uri"] or "").split()),
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "X-Payload-Length": row["payload_bytes"],
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    if row["record_type"] == "revisit":
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _urn(row["refers_to"])}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    gzip = zlib.compressobj(3, zlib.DEFLATED, 31)
    stream.write(gzip.compress(head.encode()))
    for at in range(0, len(payload), CHUNK_BYTES):
        stream.write(gzip.compress(payload[at : at + CHUNK_BYTES]))
    stream.write(gzip.compress(b"\r\n\r\n") + gzip.flush())


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``mark_revisits`` rows as one gzipped WARC file per task; returns path and number of records.

    A repeated attempt of a task writes a file of its own; only the files in the returned table count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, stream, n = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for i in range(batch.num_rows):
                if stream is None:
                    system, inner = file_system(path)
                    system.create_dir(inner.rpartition("/")[0], recursive=True)
                    stream = system.open_output_stream(inner, compression=None)
                _write_record(stream, batch.slice(i, 1).to_pylist()[0])
                n += 1
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    return stored(records.mapInArrow(write, "path string, n_records long"), "archives")


def read_records(source, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The rows of ``CHUNKS`` for an open, decompressed archive.

    Every record gives at least one row.  At most one chunk of a payload is in memory; ``digest_so_far`` is the
    SHA-256 of the payload up to the end of the row's chunk.
    """
    source = io.BufferedReader(source, 1 << 16)
    while version := source.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {version[:40]!r}")
        fields = {}
        while (line := source.readline().strip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        head = (
            _number(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
            _number(fields.get("warc-refers-to")), int(fields["x-payload-length"]),
            fields["warc-payload-digest"].removeprefix("sha256:"),
        )
        left, chunk, digest = int(fields["content-length"]), 0, hashlib.sha256()
        while left or not chunk:
            data = source.read(min(left, chunk_bytes))
            if len(data) < min(left, chunk_bytes):
                raise ValueError("the archive ends within a record")
            left -= len(data)
            digest.update(data)
            yield *head, chunk, data, digest.hexdigest(), not left
            chunk += 1
        source.read(4)


def read_archives(archives: DataFrame) -> DataFrame:
    """The chunk rows (``CHUNKS``) of all archives that ``write_archives`` returned."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for path in batch["path"].to_pylist():
                    system, inner = file_system(path)
                    with system.open_input_stream(inner, compression="gzip") as source:
                        yield from read_records(source)

        yield from batches_by_bytes(rows(), CHUNKS, lambda row: len(row[7]) + 300)

    schema = RECORDS + ", chunk int, data binary, digest_so_far string, last boolean"
    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(read, schema)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``page_id, url, html`` and return the chunk rows read back. NULL html is an empty payload."""
    payload = F.encode(whole_text("html"), "UTF-8")
    records = pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), payload.alias("payload"))
    return read_archives(write_archives(mark_revisits(records), folder))
