"""Column transforms: string normalization, temporal parsing, typed picks from mixed lists, nested reads, JSON documents."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kiln.functions.json import INTEGER_KINDS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_string(col, suffix: str, upper: bool = True) -> Column:
    """Upper-case (optionally) and append ``suffix`` unless the text already ends with it."""
    text = F.upper(_col(col)) if upper else _col(col)
    return F.when(text.endswith(suffix), text).otherwise(F.concat(text, F.lit(suffix)))


def parse_date(col, pattern: str = "yyyy-M-d", shape: str | None = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$") -> Column:
    """Text to a date with ``pattern``; NULL when the text does not have ``shape`` or is not a valid date."""
    text = _col(col)
    parsed = F.try_to_date(text, pattern)
    return F.when(text.rlike(shape), parsed) if shape else parsed


def millis_to_timestamp(col) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(_col(col))


def timestamp_to_millis(col) -> Column:
    """A timestamp to epoch milliseconds (fractions dropped toward minus infinity)."""
    return F.unix_millis(_col(col))


def transform_array(col, fn: Callable[[Column], Column] | None = None, keep: Callable[[Column], Column] | None = None,
                    flatten: bool = False) -> Column:
    """Filter (``keep``), map (``fn``) and optionally flatten list elements, in order."""
    arr = _col(col)
    if keep is not None:
        arr = F.filter(arr, keep)
    if fn is not None:
        arr = F.transform(arr, fn)
    return F.flatten(arr) if flatten else arr


def collect_typed(col, kinds: Sequence[str] = INTEGER_KINDS, fn: Callable[[Column], Column] | None = None,
                  as_type: str = "bigint") -> Column:
    """From a ``array<variant>`` keep the elements of the given runtime kinds, read as ``as_type``, mapped by ``fn``."""
    picked = F.filter(_col(col), lambda x: F.schema_of_variant(x).isin(*kinds))
    typed = F.transform(picked, lambda x: F.try_variant_get(x, "$", as_type))
    return F.transform(typed, fn) if fn is not None else typed


def select_nested(path: Sequence[str | int]) -> Column:
    """Read a nested value: names step into structs and maps, 1-based integers into arrays (NULL if absent)."""
    c = F.col(str(path[0]))
    for step in path[1:]:
        if isinstance(step, int):
            c = F.try_element_at(c, F.lit(step))
        else:
            c = c.getField(step)
    return c


def map_value(col, key: str) -> Column:
    """A map's value for ``key`` (NULL if absent)."""
    return F.try_element_at(_col(col), F.lit(key))


def to_document(cols: Sequence[str]) -> Column:
    """A JSON object of the named columns; NULL fields are left out."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))
