"""Record transforms shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stamp_value(records: DataFrame, value: str = "value", ts: str | None = "ts") -> DataFrame:
    """Prefix ``value`` with the epoch milliseconds of ``ts`` (send time when None) and a comma.

    A NULL value stays NULL; topic, partition and key are untouched.
    """
    when = F.col(ts) if ts else F.current_timestamp()
    return records.withColumn(value, F.concat(F.unix_millis(when).cast("string"), F.lit(","), F.col(value)))


def chain(df: DataFrame, transforms: Sequence[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Apply record transforms in order (an interceptor chain)."""
    for t in transforms:
        df = df.transform(t)
    return df
