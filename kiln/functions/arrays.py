"""Ordered list transforms: map, filter, folds, scans, zips and sliding windows, all as SQL higher-order functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_left(arr, zero: Column, fn: Callable[[Column, Column], Column]) -> Column:
    """``fn(..fn(fn(zero, x1), x2).., xn)``; ``fn`` need not be associative."""
    return F.aggregate(_col(arr), zero, fn)


def fold_right(arr, zero: Column, fn: Callable[[Column, Column], Column]) -> Column:
    """``fn(x1, fn(x2, ..fn(xn, zero)))``: a left fold over the reversed list with the arguments swapped."""
    return F.aggregate(F.reverse(_col(arr)), zero, lambda acc, x: fn(x, acc))


def scan_left(arr, zero: Column, fn: Callable[[Column, Column], Column]) -> Column:
    """All ``n + 1`` intermediate values of :func:`fold_left`, starting with ``zero``.

    Each step appends to the accumulated list, so the cost grows with the square of the list length; for
    running sums over long lists prefer a window over the source rows.
    """
    return F.aggregate(_col(arr), F.array(zero), lambda acc, x: F.array_append(acc, fn(F.element_at(acc, -1), x)))


def zip_shortest(a, b, left: str = "a", right: str = "b") -> Column:
    """Pairs ``struct(left, right)`` of corresponding elements, stopping at the shorter list."""
    a, b = _col(a), _col(b)
    n = F.greatest(F.least(F.size(a), F.size(b)), F.lit(0))
    # Both lists are cut once; looking elements up by place would build a computed list again for each of them.
    a, b = (F.slice(F.coalesce(c, F.array()), 1, n) for c in (a, b))
    return F.zip_with(a, b, lambda x, y: F.struct(x.alias(left), y.alias(right)))


def consecutive_pairs(arr, left: str = "a", right: str = "b") -> Column:
    """``(x_i, x_(i+1))`` for i = 1..n-1: the list zipped with itself shifted by one."""
    arr = _col(arr)
    return zip_shortest(arr, F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0))), left, right)


def sliding(arr, size: int, step: int) -> Column:
    """Chunks of ``size`` elements starting at elements 1, 1 + step, ... while the start is in the list."""
    arr = _col(arr)
    n = F.size(arr)
    chunks = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1)), F.lit(step)), lambda s: F.slice(arr, s, size))
    return F.slice(chunks, 1, F.floor((n + step - 1) / step).cast("int"))


def scan_right(arr, zero: Column, fn: Callable[[Column, Column], Column]) -> Column:
    """All ``n + 1`` intermediate values of :func:`fold_right`, ending with ``zero``."""
    return F.aggregate(
        F.reverse(_col(arr)), F.array(zero), lambda acc, x: F.array_prepend(acc, fn(x, F.element_at(acc, 1)))
    )
