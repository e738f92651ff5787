"""Shifts of the sales level, found in many monthly series at once.

Sales are summed to one row for each series and month in Spark. What is left of
a series is a few hundred months, which one step of a task cuts into regimes;
series are spread over the tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendora.functions.columns import as_double
from vendora.operators.relational import one_per_key
from vendora.sources.tables import load_tables

SERIES = ["category", "region"]
LEAST_MONTHS = 12
PENALTY = 1.5


def monthly_sales(order_items: DataFrame, shop_orders: DataFrame, products: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """(category, region, month, revenue) of every month between the first and the last sale of any series.

    Cancelled orders count; lines without a dated order do not.
    """
    unknown = F.lit("unknown")
    orders = (one_per_key(shop_orders.select("order_id", "order_date", "zip"), ["order_id"]).where("order_date is not null")
              .join(zip_areas.select("zip", "region"), "zip", "left")
              .select("order_id", F.trunc("order_date", "month").alias("month"), F.coalesce("region", unknown).alias("region")))
    revenue = F.coalesce(F.col("unit_price") * F.col("quantity"), F.lit(0))
    sales = (order_items.select("order_id", "product_id", revenue.alias("revenue")).join(orders, "order_id")
             .join(products.select("product_id", "category"), "product_id", "left")
             .groupBy(F.coalesce("category", unknown).alias("category"), "region", "month").agg(F.sum("revenue").alias("revenue")))
    span = sales.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = (sales.select(*SERIES).distinct().crossJoin(F.broadcast(span))
              .select(*SERIES, F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    return months.join(sales, [*SERIES, "month"], "left").select(*SERIES, "month", F.coalesce("revenue", F.lit(0)).alias("revenue"))


def best_cuts(x: np.ndarray, least: int = LEAST_MONTHS, penalty: float = PENALTY) -> tuple[int, ...]:
    """Where new regimes start, so that squared deviations from the regimes' means plus a price per cut are lowest.

    The price is ``penalty`` * ln(length) * the mean squared step of the series.
    Of equally good solutions the one with fewer cuts wins, then with earlier
    ones. A series under twice ``least`` is one regime.
    """
    n = len(x)
    price = penalty * np.log(n) * np.mean(np.diff(x) ** 2) if n > 1 else 0.0
    sums, squares = (np.append(0.0, np.cumsum(v)) for v in (x - x.mean(), (x - x.mean()) ** 2))
    tolerance = 1e-9 * max(squares[-1], 1e-300)

    def spread(start: int, end: int) -> float:
        return squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)

    best: dict[int, tuple[float, tuple[int, ...]]] = {}
    for end in range(min(least, n), n + 1):
        best[end] = (spread(0, end), ())
        for start in range(least, end - least + 1):
            cost, cuts = best[start][0] + price + spread(start, end), (*best[start][1], start)
            gain = best[end][0] - cost
            if gain > tolerance or (gain > -tolerance and (len(cuts), cuts) < (len(best[end][1]), best[end][1])):
                best[end] = (cost, cuts)
    return best[n][1]


def regime_cuts(sales: DataFrame) -> DataFrame:
    """The regimes of each series of monthly sales, numbered in time, with their mean monthly revenue.

    The level is judged on sales relative to the series' mean of the same
    calendar month, so seasons are no shifts.
    """
    season = Window.partitionBy(*SERIES, F.month("month"))
    level = sales.select(*SERIES, "month", as_double("revenue").alias("revenue"),
                         F.avg(as_double("revenue")).over(season).alias("usual"))
    level = level.withColumn("x", F.when(F.col("usual") == 0, 0.0).otherwise(F.try_divide("revenue", "usual")))

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month")
        starts = [0, *best_cuts(series["x"].to_numpy())]
        ends = [*starts[1:], len(series)]
        return pd.DataFrame({"category": series["category"].iloc[0], "region": series["region"].iloc[0],
                             "regime": range(1, len(starts) + 1), "first_month": series["month"].iloc[starts].to_numpy(),
                             "last_month": series["month"].iloc[[e - 1 for e in ends]].to_numpy(),
                             "mean_revenue": [series["revenue"].iloc[a:b].mean() for a, b in zip(starts, ends)]})

    return level.groupBy(*SERIES).applyInPandas(
        cut, "category string, region string, regime int, first_month date, last_month date, mean_revenue double")


def regime_cuts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return regime_cuts(monthly_sales(t["order_items"], t["shop_orders"], t["products"], t["zip_areas"]))
