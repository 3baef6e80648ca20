"""Intermediate tables and files in the folder that all machines of a cluster share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import scratch_path


def stored(df: DataFrame, label: str, compression: str | None = None, rows_at_once: int | None = None) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later steps neither repeat nor depend on it.

    Readers hold many rows at a time; ``rows_at_once`` limits these where single rows are large.
    """
    path = scratch_path(df.sparkSession, label)
    limit = {"parquet.block.row.count.limit": rows_at_once} if rows_at_once else {}
    df.write.options(**limit).parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)


@contextmanager
def small_batches(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """What runs within sends about ``size`` bytes to Python at once, for rows that are megabytes each."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def in_files(df: DataFrame, label: str) -> DataFrame:
    """``df`` if its rows come straight from files, which gives each a place in ``_metadata``; else stored first."""
    try:
        df.select("_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return stored(df, label)
    return df


def whole_text(name: str = "text") -> Column:
    """A text column with NULL as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return pa.fs.FileSystem.from_uri(path if ":" in path.split("/")[0] else f"file://{path}")


def batches_by_bytes(rows: Iterator[tuple], schema: pa.Schema, size_of, limit: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``limit`` bytes, where ``size_of(row)`` gives the bytes of a row."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += size_of(row) + 32
        if size >= limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str], at_least: int = 1) -> Iterator[pa.RecordBatch]:
    """The runs of rows with equal number ``keys`` in a sorted stream; runs of fewer than ``at_least`` rows are left out."""
    held: list[pa.RecordBatch] = []

    def key(batch: pa.RecordBatch, row: int) -> list:
        return [batch[k][row] for k in keys]

    def run() -> Iterator[pa.RecordBatch]:
        if sum(b.num_rows for b in held) >= at_least:
            yield held[0] if len(held) == 1 else pa.concat_batches(held)

    for batch in batches:
        if not batch.num_rows:
            continue
        changes = np.zeros(batch.num_rows - 1, bool)
        for k in keys:
            values = batch[k].to_numpy(zero_copy_only=False)
            changes |= values[1:] != values[:-1]
        starts = np.concatenate([[0], np.flatnonzero(changes) + 1])
        if held and key(held[0], 0) != key(batch, 0):
            yield from run()
            held = []
        if len(starts) > 1:
            held.append(batch.slice(0, starts[1]))
            yield from run()
            stops = np.append(starts[2:], batch.num_rows)
            for i in np.flatnonzero((stops - starts[1:] >= at_least)[:-1]):
                yield batch.slice(starts[1 + i], stops[i] - starts[1 + i])
            held = [batch.slice(starts[-1])]
        else:
            held.append(batch)
    if held:
        yield from run()
