"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    An expression named inside another array function's lambda would be computed again for
    every element.
    """
    return F.transform(F.array(value), use)[0]


def upto(n: Column) -> Column:
    """The whole numbers from 0 to n - 1; none if n is 0 or less."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def neighbours(array: Column, at: Column, n: int) -> list[Column]:
    """The ``n`` elements of ``array`` from position ``at`` (0-based) on.

    In a lambda, slice() would copy the whole array for every element.
    """
    return [F.get(array, at + i) for i in range(n)]
