"""Typed reads from JSON text, keeping JSON's own types (a JSON integer is not a string holding digits)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def is_one_value(text: Column) -> Column:
    """Whether a text is one JSON value and nothing else: Spark's parsers stop after the first and ignore the rest.

    As a field of an object, with another field after it, the value must end where the text does.
    """
    framed = F.concat(F.lit('{"value":'), text, F.lit(',"after":1}'))
    return F.json_object_keys(framed) == F.array(F.lit("value"), F.lit("after"))


def parse_object(text) -> Column:
    """The JSON text as a variant when it is a complete JSON object, else NULL."""
    text = F.col(text) if isinstance(text, str) else text
    v = F.try_parse_json(text)
    return F.when(F.schema_of_variant(v).startswith("OBJECT") & is_one_value(text), v)


def json_string(v: Column, path: str) -> Column:
    """The field at ``path`` when it is a JSON string, else NULL."""
    field = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def json_integer(v: Column, path: str, type_name: str = "bigint") -> Column:
    """The field at ``path`` when it is a JSON integer (no fraction or exponent), else NULL."""
    field = F.try_variant_get(v, path, "variant")
    return F.when(
        F.schema_of_variant(field).isin(*INTEGER_KINDS), F.try_variant_get(field, "$", type_name)
    )


def as_object_map(text) -> Column:
    """A JSON object as ``map<string, variant>`` of its top-level fields; NULL unless it is an object."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(is_one_value(text), F.from_json(text, "map<string,variant>"))
