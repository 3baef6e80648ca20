"""Projections, filters, SQL over named frames, first-match classification and set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def project_typed(df: DataFrame, schema: StructType | str, by_position: bool = False) -> DataFrame:
    """Name and type the fields of ``df``: by position (tuples) or by name (casting each column)."""
    target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    if by_position:
        renamed = df.toDF(*[f.name for f in target.fields])
        return renamed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    return df.to(target)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows satisfying a Boolean column or SQL predicate text; NULL does not pass."""
    return df.filter(predicate)


def sql_query(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames referenced by name in ``text`` (``{name}`` placeholders)."""
    return spark.sql(text, **tables)


def filter_text(df: DataFrame, col: str, pattern: str, mode: str = "contains") -> DataFrame:
    """Case-sensitive ``contains`` or ``startswith`` filter on a text column."""
    c = F.col(col)
    return df.filter(c.contains(pattern) if mode == "contains" else c.startswith(pattern))


def classify_rows(df: DataFrame, cases: Sequence[tuple[Column, object]], default, out: str) -> DataFrame:
    """``out`` from the first ``(condition, value)`` whose condition holds, else ``default``."""
    expr = None
    for cond, value in cases:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return df.withColumn(out, d if expr is None else expr.otherwise(d))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each row."""
    return df.distinct()


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates; missing columns become NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
