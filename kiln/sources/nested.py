"""Delimited text with nested fields: ``,`` between fields, ``_`` between items, ``:`` inside map entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def load_nested(lines: DataFrame, col: str = "line") -> DataFrame:
    """Load ``name,friends,children,address`` lines into array, map and struct columns.

    A line that holds further separators is read by position; what is then no number or missing is NULL.
    """
    f = F.split(F.col(col), ",", -1)
    friends_text = F.coalesce(F.get(f, F.lit(1)), F.lit(""))
    children_text = F.coalesce(F.get(f, F.lit(2)), F.lit(""))
    addr = F.split(F.get(f, F.lit(3)), "_", 2)
    friends = F.when(friends_text == "", F.array().cast("array<string>")).otherwise(F.split(friends_text, "_", -1))
    pairs = F.when(children_text == "", F.array().cast("array<string>")).otherwise(F.split(children_text, "_", -1))
    entries = F.transform(
        pairs,
        lambda p: F.struct(
            F.split(p, ":", 2).getItem(0).alias("key"),
            F.get(F.split(p, ":", 2), F.lit(1)).try_cast("int").alias("value"),
        ),
    )
    # Of a repeated key the last value counts.
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == e["key"]))
    children = F.map_from_entries(last)
    return lines.select(
        *[c for c in lines.columns if c != col],
        F.element_at(f, 1).alias("name"),
        friends.alias("friends"),
        children.alias("children"),
        F.struct(F.get(addr, F.lit(0)).alias("street"), F.try_element_at(addr, F.lit(2)).alias("city")).alias("address"),
    )


def read_nested_delimited(spark, path: str) -> DataFrame:
    """Read ``name,friends,children,address`` text lines from ``path`` into nested columns."""
    return load_nested(spark.read.text(path).withColumnRenamed("value", "line"))
