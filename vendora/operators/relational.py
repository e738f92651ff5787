"""Deduplication, spines, extreme-value picks and long/wide reshapes.

None of these gathers data on the driver: spines are generated by
``sequence`` + ``explode`` from a one-row aggregate, picks are aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.functions.columns import col


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key.

    For tables whose repeated rows are exact copies; hashes on the key only,
    which is cheaper than a whole-row distinct.
    """
    return df.dropDuplicates(list(keys))


def date_spine(lo: Column, hi: Column, name: str = "date") -> Column:
    """An ``explode`` generator of every day from ``lo`` to ``hi`` inclusive."""
    return F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias(name)


def horizon(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with its 1-based
    ``position``. ``posexplode`` numbers the days without a window."""
    return (spark.range(1)
            .select(F.posexplode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)),
                                            F.expr("INTERVAL 1 DAY"))).alias("pos", "date"))
            .select((F.col("pos") + 1).cast("int").alias("position"), "date"))


def int_domain(spark: SparkSession, name: str, values: Sequence[int]) -> DataFrame:
    """A small literal table of integers (months, weekdays, offsets)."""
    return spark.createDataFrame([(int(v),) for v in values], f"{name} int")


def pick_extreme(label, value, order, highest: bool) -> Column:
    """Label of the highest (or lowest) non-null value; ties go to the
    smallest ``order``. An aggregate expression."""
    value = col(value).cast("double")
    key = F.struct((-value if highest else value).alias("v"), col(order).alias("o"))
    return F.min_by(col(label), F.when(value.isNotNull(), key))


def pick_extreme_value(value, highest: bool) -> Column:
    value = col(value).cast("double")
    return F.max(value) if highest else F.min(value)


def unpivot_measures(df: DataFrame, ids: Sequence[str], measures: dict[str, Column],
                     name: str, value_name: str) -> DataFrame:
    """Wide to long: one output row per input row and measure."""
    packed = F.array(*[F.struct(F.lit(k).alias(name), v.alias(value_name))
                       for k, v in measures.items()])
    return df.select(*ids, F.inline(packed))
