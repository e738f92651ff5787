"""Calendar expressions: weekday numbering, names, month offsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendora.functions.columns import col

# English weekday names, Monday first (weekday 0).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def weekday(d) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(col(d))


def day_name(d) -> Column:
    """Full English weekday name."""
    return F.date_format(col(d), "EEEE")


def month_offset(later, earlier) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    later, earlier = col(later), col(earlier)
    return (F.lit(12) * (F.year(later) - F.year(earlier))
            + (F.month(later) - F.month(earlier))).cast("int")


def is_month_end(d) -> Column:
    return col(d) == F.last_day(col(d))


def date_lit(value: str) -> Column:
    return F.to_date(F.lit(value))
