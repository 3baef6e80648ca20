"""Evaluating an expensive per-row expression once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns whose expressions are evaluated once per row.

    The optimizer pushes filters below projections by substituting column definitions into the predicate,
    so a costly definition (a regex split, a JSON parse) used by several filters and fields would run once
    per use.  Produced by a one-row generator, the columns are opaque to that substitution.
    """
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(packed))
