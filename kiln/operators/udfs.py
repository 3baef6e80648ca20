"""User functions: scalar, aggregate and table functions, kept vectorized where Python is needed."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udtf, pandas_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MASK64 = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finalizer over an array of unsigned 64-bit integers."""
    with np.errstate(over="ignore"):
        z = x + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return (z ^ (z >> np.uint64(31))) & _MASK64


def make_append_salt(seed: int = 0):
    """A vectorized scalar function ``(text, key) -> text || d`` with ``0 <= d < 10`` drawn from ``(seed, key)``.

    The draw depends only on the seed and the row key, so retried tasks repeat it.
    """

    @pandas_udf("string")
    def append_salt(text: pd.Series, key: pd.Series) -> pd.Series:
        keys = key.fillna(0).astype("int64").to_numpy().view(np.uint64)
        with np.errstate(over="ignore"):
            h = _mix64(keys ^ _mix64(np.full(len(keys), seed, dtype=np.uint64)))
        u = (h >> np.uint64(11)).astype(np.float64) * (1.0 / (1 << 53)) * 10.0
        salts = pd.Series([np.format_float_positional(v, trim="-") for v in u], index=text.index)
        return text.where(text.isna(), text + salts)

    return append_salt


def apply_udf(df: DataFrame, fn, cols: Sequence[str], out: str) -> DataFrame:
    """Run a user's (vectorized) scalar function over columns."""
    return df.withColumn(out, fn(*[F.col(c) for c in cols]))


def register_udf(spark: SparkSession, name: str, fn) -> None:
    """Make a scalar function callable from SQL under ``name``."""
    spark.udf.register(name, fn)


@arrow_udtf(returnType="line_no bigint, field_no int, field string")
class SplitFields:
    """Tables ``line_no, line`` to one row per tab-separated field, a batch of lines at a time.

    Trailing empty fields are dropped, but an empty line gives one empty field.  A NULL line gives none.
    """

    def eval(self, lines: pa.RecordBatch) -> Iterator[pa.Table]:
        numbers, text = lines.columns
        trimmed = pc.utf8_rtrim(text, characters="\t")
        some = pc.fill_null(pc.or_(pc.equal(text, ""), pc.not_equal(trimmed, "")), False)
        fields = pc.split_pattern(trimmed.filter(some), "\t")
        line = pc.list_parent_indices(fields)
        first = pc.take(fields.offsets, line).to_numpy(zero_copy_only=False)
        field_no = pa.array(np.arange(1, len(line) + 1) - first, pa.int32())
        columns = [numbers.filter(some).take(line), field_no, pc.list_flatten(fields)]
        yield pa.table(columns, ["line_no", "field_no", "field"])


def apply_udaf(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    zero: Callable[[], tuple],
    add: Callable[[tuple, object], tuple],
    merge: Callable[[tuple, tuple], tuple],
    finish: Callable[[tuple], object],
    state_schema: str,
    result_type: str,
) -> DataFrame:
    """A user aggregate in the zero / add / merge / finish shape, combined on the map side.

    Each task sorts its rows by key and folds one key at a time into a state.  The states are hash-partitioned on
    the keys, then merged and finished in the same way.  A task holds one state, whatever the number of keys or the
    size of a group; Spark's sort spills.  NULL keys form a group, and ``add`` gets None for a NULL value.
    """
    keys = list(keys)
    states = StructType.fromDDL(state_schema)
    key_fields = [df.schema[k] for k in keys]
    partial_schema = StructType(key_fields + states.fields)
    result_schema = StructType(key_fields + StructType.fromDDL(f"result {result_type}").fields)
    rows = df.select(*keys, value).sortWithinPartitions(*keys)
    partials = rows.mapInArrow(
        _fold_runs(len(keys), zero, lambda state, row: add(state, row[0]), lambda state: state, partial_schema),
        partial_schema,
    )
    return partials.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        _fold_runs(len(keys), zero, merge, lambda state: (finish(state),), result_schema), result_schema
    )


def _fold_runs(n_keys: int, zero: Callable, step: Callable, emit: Callable, schema: StructType, batch_rows: int = 10_000):
    """A ``mapInArrow`` function that folds each run of rows with equal leading ``n_keys`` columns into one row."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        done: list[tuple] = []
        for _, run in groupby(rows, key=lambda row: tuple("NaN" if k != k else (k,) for k in row[:n_keys])):
            state = zero()
            for row in run:
                state = step(state, row[n_keys:])
            done.append((*row[:n_keys], *emit(state)))
            if len(done) == batch_rows:
                yield _record_batch(done, arrow)
                done = []
        if done:
            yield _record_batch(done, arrow)

    return fold


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def apply_udtf(spark: SparkSession, df: DataFrame, name: str, table_function) -> DataFrame:
    """Run a user's Arrow table function over ``df``, a batch of rows at a time in each partition.

    It stays registered as ``name``, to be called from SQL as ``SELECT * FROM name(TABLE(...))``.
    """
    spark.udtf.register(name, table_function)
    return spark.sql(f"SELECT * FROM {name}(TABLE(SELECT * FROM {{rows}}))", rows=df)
