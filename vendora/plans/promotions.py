"""Promotions that orders should have had, and each category's distance to its promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendora.functions.columns import as_double
from vendora.operators.relational import date_spine, one_per_key
from vendora.sources.tables import load_tables


def _line_value():
    return F.coalesce(F.col("unit_price") * F.col("quantity"), F.lit(0)).cast("decimal(38,2)")


def _month(date):
    return F.trunc(date, "month")


def fitting_promotions(lines: DataFrame, promotions: DataFrame, products: DataFrame) -> DataFrame:
    """Every line of (order_date, category, order_value, ...) with each promotion that fits it.

    Promotions are listed for each month and category that they cover, so lines
    meet them by equal keys; only the few of their own month are compared by
    date and value. A null end date, category or minimum sets no limit.
    """
    last = lines.agg(F.max("order_date").alias("last_date"))
    categories = products.select(F.col("category").alias("promo_category")).distinct()
    promos = (promotions.where("start_date is not null").crossJoin(F.broadcast(last))
              .withColumn("until", F.coalesce("end_date", "last_date")).where("until >= start_date")
              .select("promo_id", "start_date", "until", "applicable_category", "stackable_flag", "min_order_value",
                      F.explode(F.sequence(_month("start_date"), _month("until"), F.expr("INTERVAL 1 MONTH"))).alias("promo_month")))
    # An open promotion covers all categories, and products without one.
    limited = promos.where("applicable_category is not null").withColumn("promo_category", F.col("applicable_category"))
    covering = limited.unionByName(promos.where("applicable_category is null").crossJoin(F.broadcast(categories)))
    covering = covering.withColumnRenamed("promo_id", "fitting_id")
    return lines.join(covering, (_month("order_date") == F.col("promo_month")) & F.col("category").eqNullSafe(F.col("promo_category"))
                      ).where(F.col("order_date").between(F.col("start_date"), F.col("until"))
                              & (F.col("min_order_value").isNull() | (as_double("order_value") >= F.col("min_order_value"))))


def missed_promotions(order_items: DataFrame, shop_orders: DataFrame, products: DataFrame, promotions: DataFrame) -> DataFrame:
    """(order_id, promo_id, lines, value) of promotions that fit lines of an order but were not given.

    A line that names a promotion already misses only those that may be stacked,
    and one that names two misses none.
    """
    orders = one_per_key(shop_orders.select("order_id", "order_date"), ["order_id"]).where("order_date is not null")
    lines = order_items.select("order_id", "product_id", "promo_id", "promo_id_2", _line_value().alias("value"))
    totals = lines.groupBy("order_id").agg(F.sum("value").alias("order_value"))
    placed = (lines.join(orders, "order_id").join(totals, "order_id")
              .join(products.select("product_id", "category"), "product_id"))
    named = F.array_distinct(F.array_compact(F.array("promo_id", "promo_id_2")))
    missed = (~F.array_contains(named, F.col("fitting_id"))
              & ((F.size(named) == 0) | ((F.size(named) == 1) & F.coalesce(F.col("stackable_flag") == 1, F.lit(False)))))
    return (fitting_promotions(placed, promotions, products).where(missed)
            .groupBy("order_id", F.col("fitting_id").alias("promo_id"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("value").cast("decimal(38,2)").alias("value")))


def event_distance(days: DataFrame, spans: DataFrame, key: str) -> DataFrame:
    """``days`` (key, date) with the spans (key, start_date, end_date) around each.

    ``running`` counts the spans that hold the day, both ends included; a null
    end never comes. ``days_since_end`` and ``days_to_start`` are the distances
    to the last end before it and the next start after it, or null. Spans are
    first counted for each key and date, so a key's window holds one row a day.
    """
    event = F.inline(F.array(F.struct(F.col("start_date").alias("date"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
                             F.struct(F.col("end_date").alias("date"), F.lit(0).alias("started"), F.lit(1).alias("ended"))))
    timeline = (days.select(key, "date", F.lit(0).alias("started"), F.lit(0).alias("ended"), F.lit(True).alias("wanted"))
                .unionByName(spans.select(key, event).where("date is not null").withColumn("wanted", F.lit(False)))
                .groupBy(key, "date").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"),
                                          F.max("wanted").alias("wanted")))
    ordered = Window.partitionBy(key).orderBy("date")
    before, after = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(1, Window.unboundedFollowing)
    last_end = F.max(F.when(F.col("ended") > 0, F.col("date"))).over(before)
    next_start = F.min(F.when(F.col("started") > 0, F.col("date"))).over(after)
    running = F.sum("started").over(ordered) - F.coalesce(F.sum("ended").over(before), F.lit(0))
    return timeline.select(key, "date", running.alias("running"), F.datediff("date", last_end).alias("days_since_end"),
                           F.datediff(next_start, "date").alias("days_to_start"), "wanted").where("wanted").drop("wanted")


def promotion_distance(order_items: DataFrame, shop_orders: DataFrame, products: DataFrame, promotions: DataFrame) -> DataFrame:
    """Daily revenue of each category beside its running promotions and the days since the last and until the next."""
    orders = one_per_key(shop_orders.select("order_id", "order_date"), ["order_id"])
    categories = products.select("category").where("category is not null").distinct()
    days = shop_orders.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).select(
        date_spine(F.col("first"), F.col("last"))).crossJoin(F.broadcast(categories))
    revenue = (order_items.select("order_id", "product_id", _line_value().alias("value"))
               .join(products.select("product_id", "category"), "product_id").join(orders, "order_id")
               .groupBy("category", F.col("order_date").alias("date")).agg(F.sum("value").alias("revenue")))
    spans = (promotions.where("start_date is not null and (end_date is null or end_date >= start_date)")
             .join(F.broadcast(categories), F.col("applicable_category").isNull()
                   | (F.col("applicable_category") == F.col("category"))))
    return (event_distance(days, spans, "category").join(revenue, ["category", "date"], "left")
            .select("category", "date", F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
                    "running", "days_since_end", "days_to_start"))


def missed_promotions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return missed_promotions(t["order_items"], t["shop_orders"], t["products"], t["promotions"])


def promotion_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return promotion_distance(t["order_items"], t["shop_orders"], t["products"], t["promotions"])


# --- the same questions as DuckDB SQL, for tests --------------------------

_PLACED = """
WITH placed AS (SELECT DISTINCT ON (order_id) order_id, order_date FROM shop_orders),
     line AS (SELECT i.*, coalesce(unit_price * quantity, 0) AS value, order_date, category
              FROM order_items i JOIN placed USING (order_id) LEFT JOIN products USING (product_id))
"""

MISSED_PROMOTIONS_SQL = _PLACED + """,
     total AS (SELECT order_id, sum(value) AS order_value FROM line GROUP BY 1)
SELECT order_id, p.promo_id, count(*) AS lines, CAST(sum(value) AS DECIMAL(38,2)) AS value
FROM line l JOIN total USING (order_id) JOIN promotions p
  ON order_date >= p.start_date AND (p.end_date IS NULL OR order_date <= p.end_date)
 AND (p.applicable_category IS NULL OR p.applicable_category = category)
 AND (p.min_order_value IS NULL OR CAST(order_value AS DOUBLE) >= p.min_order_value)
WHERE l.promo_id IS DISTINCT FROM p.promo_id AND l.promo_id_2 IS DISTINCT FROM p.promo_id
  AND ((l.promo_id IS NULL AND l.promo_id_2 IS NULL)
       OR (p.stackable_flag = 1 AND (l.promo_id IS NULL OR l.promo_id_2 IS NULL OR l.promo_id = l.promo_id_2)))
GROUP BY 1, 2
"""

PROMOTION_DISTANCE_SQL = _PLACED + """,
     day AS (SELECT category, CAST(d AS DATE) AS date
             FROM (SELECT DISTINCT category FROM products WHERE category IS NOT NULL),
                  (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS d FROM shop_orders)),
     span AS (SELECT * FROM promotions WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)),
     around AS (SELECT d.category, date, count(*) FILTER (WHERE start_date <= date AND (end_date IS NULL OR date <= end_date)) AS running,
                       max(end_date) FILTER (WHERE end_date < date) AS last_end,
                       min(start_date) FILTER (WHERE start_date > date) AS next_start
                FROM day d LEFT JOIN span s ON s.applicable_category IS NULL OR s.applicable_category = d.category GROUP BY 1, 2)
SELECT category, date, CAST(coalesce((SELECT sum(value) FROM line l WHERE l.category = a.category AND l.order_date = a.date), 0)
       AS DECIMAL(38,2)) AS revenue, running, CAST(date - last_end AS INTEGER) AS days_since_end,
       CAST(next_start - date AS INTEGER) AS days_to_start
FROM around a
"""
