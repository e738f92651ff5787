"""Column helpers for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def following(values: Column, step: int = 1) -> Column:
    """The array without its first ``step`` elements."""
    return F.slice(values, F.lit(1 + step), F.size(values))
