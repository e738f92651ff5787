"""Monthly unit sales by product and region, forecast by whichever simple forecaster did best on each series.

Sales are summed to one row a month; a series is then an array of the latest six
years, and every forecast and error is computed within its row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.functions.columns import is_value
from vendora.functions.dates import month_offset
from vendora.plans.marts import orders_once
from vendora.plans.sqlparts import ORDER_ONCE, with_ctes
from vendora.sources.tables import load_tables

FORECAST_START = dt.date(2023, 1, 1)
#: Months of a forecast, and of the periods before it on which forecasters are compared.
PERIOD = 18
YEAR, PROFILE = 12, 36
HISTORY = PROFILE + 2 * PERIOD


def monthly_units(order_items: DataFrame, shop_orders: DataFrame, products: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """(product_id, region, category, month, units) of all months with lines of orders that were not cancelled."""
    unknown = F.lit("unknown")
    orders = (orders_once(shop_orders).where(F.col("order_date").isNotNull() & ~is_value("order_status", "cancelled"))
              .join(zip_areas.select("zip", "region"), "zip", "left")
              .select("order_id", F.trunc("order_date", "month").alias("month"), F.coalesce("region", unknown).alias("region")))
    return (order_items.select("order_id", "product_id", F.coalesce("quantity", F.lit(0)).alias("quantity"))
            .join(orders, "order_id").groupBy("product_id", "region", "month").agg(F.sum("quantity").alias("units"))
            .join(products.select("product_id", F.coalesce("category", unknown).alias("category")), "product_id", "left")
            .withColumn("category", F.coalesce("category", unknown)))


def _history(start: dt.date) -> Column:
    """Units of the last `HISTORY` months before ``start``, oldest first; an aggregate expression."""
    place = F.lit(HISTORY) - month_offset(F.lit(start), "month")
    sums = F.map_from_entries(F.collect_list(F.when((place >= 0) & (place < HISTORY), F.struct(place, "units"))))
    return F.transform(F.sequence(F.lit(0), F.lit(HISTORY - 1)), lambda i: F.coalesce(F.try_element_at(sums, i), F.lit(0)).cast("double"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, v: a + v)


def _forecasts(start: int) -> dict[str, Column]:
    """Each forecaster's array of `PERIOD` months from place ``start`` of the history on, in order of preference."""
    units, category = F.col("history"), F.col("category_history")
    level = _total(F.slice(units, start - YEAR + 1, YEAR)) / YEAR
    all_units = _total(F.slice(category, start - PROFILE + 1, PROFILE))

    def monthly(value) -> Column:
        """``value(place)`` for the same calendar month of the last year before the period."""
        return F.transform(F.sequence(F.lit(0), F.lit(PERIOD - 1)), lambda i: value(start - YEAR + i % YEAR))

    def seasonal(place: Column) -> Column:
        same_month = sum((F.get(category, place - YEAR * y) for y in range(1, PROFILE // YEAR)), F.get(category, place))
        return F.coalesce(F.try_divide(level * YEAR * same_month, all_units), level)

    return {"last_year": monthly(lambda place: F.get(units, place)), "level": monthly(lambda place: level),
            "seasonal": monthly(seasonal)}


def demand_forecast(sales: DataFrame, start: dt.date = FORECAST_START) -> DataFrame:
    """Forecast units of every series of `monthly_units` for the `PERIOD` months from ``start`` on.

    Last year's months, their mean, and that mean with the category's seasons are
    each tried on the two periods before ``start``, from what was known then. The
    one with the lowest mean squared error forecasts; if equal, the first named.
    """
    totals = sales.groupBy("category", "month").agg(F.sum("units").alias("units"))
    categories = totals.groupBy("category").agg(_history(start).alias("category_history"))
    series = sales.groupBy("product_id", "region", "category").agg(_history(start).alias("history")).join(categories, "category")
    tried = [(at, _forecasts(at)) for at in (PROFILE, PROFILE + PERIOD)]
    choices = []
    for rank, (name, forecast) in enumerate(_forecasts(HISTORY).items()):
        errors = [_total(F.zip_with(made[name], F.slice("history", at + 1, PERIOD), lambda f, y: (f - y) * (f - y))) for at, made in tried]
        mse = sum(errors[1:], errors[0]) / (PERIOD * len(tried))
        # Rounded, so that equal errors stay equal however they were summed.
        choices.append(F.struct(F.round(mse, 7).alias("order"), F.lit(rank).alias("rank"), F.lit(name).alias("forecaster"),
                                mse.alias("mse"), forecast.alias("units")))
    return (series.select("product_id", "region", F.array_min(F.array(*choices)).alias("best"))
            .select("product_id", "region", "best.forecaster", "best.mse", F.posexplode("best.units").alias("ahead", "units"))
            .select("product_id", "region", F.add_months(F.lit(start), F.col("ahead")).alias("month"), "forecaster", "mse", "units"))


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return demand_forecast(monthly_units(t["order_items"], t["shop_orders"], t["products"], t["zip_areas"]))


# --- the same question as DuckDB SQL, for tests ---------------------------

DEMAND_FORECAST_SQL = with_ctes(ORDER_ONCE, """sale AS (
  SELECT i.product_id, coalesce(z.region, 'unknown') AS region, coalesce(p.category, 'unknown') AS category,
    CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(coalesce(quantity, 0) AS DOUBLE) AS units
  FROM order_items i JOIN order_once o USING (order_id) LEFT JOIN zip_areas z USING (zip)
  LEFT JOIN products p ON p.product_id = i.product_id
  WHERE order_date IS NOT NULL AND order_status IS DISTINCT FROM 'cancelled')""", """series AS (
  SELECT DISTINCT product_id, region, category FROM sale)""", """period AS (
  SELECT CAST(s AS DATE) AS start, CAST(s + to_months(CAST(o AS INTEGER)) AS DATE) AS month,
    CAST(s + to_months(CAST(o % 12 - 12 AS INTEGER)) AS DATE) AS last_month
  FROM (VALUES (DATE '2020-01-01'), (DATE '2021-07-01'), (DATE '2023-01-01')) v(s), range(18) r(o))""", """monthly AS (
  SELECT product_id, region, month, sum(units) AS units FROM sale GROUP BY ALL)""", """level AS (
  SELECT product_id, region, start, sum(units) / 12 AS level FROM monthly m, (SELECT DISTINCT start FROM period)
  WHERE m.month < start AND m.month >= start - INTERVAL 12 MONTH GROUP BY ALL)""", """season AS (
  SELECT category, start, month(month) AS m, sum(units) AS units, sum(sum(units)) OVER (PARTITION BY category, start) AS total
  FROM sale, (SELECT DISTINCT start FROM period)
  WHERE month < start AND month >= start - INTERVAL 36 MONTH GROUP BY category, start, month(month))""", """made AS (
  SELECT s.product_id, s.region, p.start, p.month, coalesce(a.units, 0) AS actual, coalesce(y.units, 0) AS last_year,
    coalesce(l.level, 0) AS level,
    CASE WHEN coalesce(t.total, 0) = 0 THEN coalesce(l.level, 0) ELSE coalesce(l.level, 0) * 12 * coalesce(c.units, 0) / t.total END AS seasonal
  FROM series s CROSS JOIN period p
  LEFT JOIN monthly a ON a.product_id = s.product_id AND a.region = s.region AND a.month = p.month
  LEFT JOIN monthly y ON y.product_id = s.product_id AND y.region = s.region AND y.month = p.last_month
  LEFT JOIN level l ON l.product_id = s.product_id AND l.region = s.region AND l.start = p.start
  LEFT JOIN (SELECT DISTINCT category, start, total FROM season) t ON t.category = s.category AND t.start = p.start
  LEFT JOIN season c ON c.category = s.category AND c.start = p.start AND c.m = month(p.month))""", """tried AS (
  UNPIVOT made ON last_year, level, seasonal INTO NAME forecaster VALUE units)""", """judged AS (
  SELECT product_id, region, forecaster, avg((units - actual) ** 2) AS mse FROM tried WHERE start < DATE '2023-01-01' GROUP BY ALL)""",
                                body="""
SELECT product_id, region, month, forecaster, mse, units FROM tried JOIN (
  SELECT * FROM judged QUALIFY row_number() OVER (PARTITION BY product_id, region
    ORDER BY round(mse, 7), list_position(['last_year', 'level', 'seasonal'], forecaster)) = 1) USING (product_id, region, forecaster)
WHERE start = DATE '2023-01-01'""")
