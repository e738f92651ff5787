"""Null-safe arithmetic, text normalisation and statistics as Column
expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Trim surrounding spaces and lower-case, so 'Cancelled ' equals 'cancelled'."""
    return F.lower(F.trim(col(c)))


def as_double(c) -> Column:
    return col(c).cast("double")


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double; null when the divisor is 0 or null."""
    return F.try_divide(as_double(num), as_double(den))


def pct(num, den) -> Column:
    """``100 * num / den`` as a double; null on a 0 or null divisor."""
    return F.lit(100.0) * safe_ratio(num, den)


def is_value(c, value) -> Column:
    """True when ``c`` equals ``value``; false (never null) for a null ``c``."""
    return F.coalesce(col(c) == F.lit(value), F.lit(False))


def flag(cond: Column) -> Column:
    """A boolean condition as a 0/1 integer; null conditions give 0."""
    return F.coalesce(cond.cast("int"), F.lit(0))


def pearson(x, y) -> Column:
    """Pearson correlation over rows where both sides are non-null.

    Null, never an error or NaN, when fewer than two pairs exist or either
    side is constant.
    """
    x, y = as_double(x), as_double(y)
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def pair_count(x, y) -> Column:
    """Number of rows where both ``x`` and ``y`` are non-null."""
    return F.regr_count(as_double(y), as_double(x))


def dec(c, precision: int = 38, scale: int = 2) -> Column:
    return col(c).cast(f"decimal({precision},{scale})")
