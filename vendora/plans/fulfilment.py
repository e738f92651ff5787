"""Payment, delivery and stock questions: what was paid against what was due,
how long deliveries take, and where stock should move.

Scale notes. Lines are summed per order before they meet orders; percentiles
come from counts per number of days; category totals are aggregates joined
back, so a category with most products is not one task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.functions.columns import as_double, dec, is_value, pct, safe_ratio
from vendora.functions.dates import month_offset
from vendora.operators.relational import one_per_key
from vendora.plans.marts import orders_once
from vendora.plans.sqlparts import ORDER_ONCE, with_ctes
from vendora.sources.tables import load_tables

STOCK_MONTHS = 12


def reconcile_payments(shop_orders: DataFrame, order_items: DataFrame, shipments: DataFrame,
                       payments: DataFrame) -> DataFrame:
    """Amount due (lines and shipping) and amount paid of every order that is
    ordered or paid, with the outcome: no_order, unpaid, matched, underpaid or
    overpaid. Amounts are exact."""
    zero = F.lit(0)
    orders = orders_once(shop_orders).select("order_id", "order_status", F.lit(True).alias("ordered"))
    paid = one_per_key(payments, ["order_id"]).select("order_id", F.col("payment_value").alias("paid"))
    due = order_items.groupBy("order_id").agg(F.sum(F.col("unit_price") * F.col("quantity")).alias("due"))
    fees = one_per_key(shipments, ["order_id"]).select("order_id", "shipping_fee")
    difference = F.col("difference")
    return (orders.join(paid, "order_id", "full").join(due, "order_id", "left").join(fees, "order_id", "left")
            .withColumn("expected", dec(F.coalesce("due", zero) + F.coalesce("shipping_fee", zero)))
            .withColumn("difference", dec(F.col("paid") - F.col("expected")))
            .select("order_id", is_value("order_status", "cancelled").alias("cancelled"), "expected", "paid", "difference",
                    F.when(F.col("ordered").isNull(), "no_order").when(F.col("paid").isNull(), "unpaid")
                    .when(difference == 0, "matched").when(difference < 0, "underpaid").otherwise("overpaid")
                    .alias("outcome")))


def delivery_performance(shipments: DataFrame, shop_orders: DataFrame, zip_areas: DataFrame,
                         order_returns: DataFrame) -> DataFrame:
    """Shipments, deliveries, days from order to delivery (mean, median, 90th
    percentile) and the share returned for late delivery, by region and order
    year. Only deliveries with their dates in order count beyond the first
    column."""
    orders = (one_per_key(shop_orders, ["order_id"]).where(F.col("order_date").isNotNull())
              .join(zip_areas.select("zip", "region"), "zip", "left"))
    reason = F.lower(F.btrim("return_reason", F.lit(" \t\r\n")))
    late = order_returns.where(reason == "late_delivery").select("order_id", F.lit(True).alias("late")).distinct()
    delivered = (F.col("order_date") <= F.col("ship_date")) & (F.col("ship_date") <= F.col("delivery_date"))
    days = F.when(delivered, F.datediff("delivery_date", "order_date"))
    return (one_per_key(shipments, ["order_id"]).join(orders, "order_id").join(late, "order_id", "left")
            .select(F.coalesce("region", F.lit("unknown")).alias("region"), F.year("order_date").alias("year"),
                    days.alias("days"), "late")
            .groupBy("region", "year")
            .agg(F.count(F.lit(1)).alias("shipments"), F.count("days").alias("delivered"),
                 F.avg("days").alias("mean_days"), F.percentile("days", F.lit(0.5)).alias("median_days"),
                 F.percentile("days", F.lit(0.9)).alias("p90_days"),
                 pct(F.count_if(F.col("late") & F.col("days").isNotNull()), F.count("days")).alias("late_return_pct")))


def stock_reallocation(inventory: DataFrame, products: DataFrame, months: int = STOCK_MONTHS) -> DataFrame:
    """Units to add to (positive) or take from each product of the latest
    snapshot, so that a category's stock is shared out by recent sales.
    Missing and negative counts are 0; products without a category are left
    out; a category without recent sales has no fair stock."""
    snapshots = one_per_key(inventory.select("snapshot_date", "product_id", "stock_on_hand", "units_sold"),
                            ["snapshot_date", "product_id"])
    latest = inventory.agg(F.max("snapshot_date").alias("latest"))
    current = F.col("snapshot_date") == F.col("latest")

    def units(name: str):
        return F.greatest(F.coalesce(F.col(name), F.lit(0)), F.lit(0))

    listed = (snapshots.crossJoin(F.broadcast(latest)).where(month_offset("latest", "snapshot_date") < months)
              .groupBy("product_id")
              .agg(F.max(F.when(current, units("stock_on_hand"))).alias("stock"), F.sum(units("units_sold")).alias("recent_sales"))
              .where(F.col("stock").isNotNull())
              .join(products.where(F.col("category").isNotNull()).select("product_id", "category"), "product_id"))
    totals = listed.groupBy("category").agg(F.sum("stock").alias("all_stock"), F.sum("recent_sales").alias("all_sales"))
    return (listed.join(totals, "category")
            .withColumn("fair_stock", safe_ratio(as_double("all_stock") * F.col("recent_sales"), "all_sales"))
            .select("product_id", "category", "stock", "recent_sales", "fair_stock",
                    (F.col("fair_stock") - F.col("stock")).alias("move")))


# --- jobs over a folder of raw tables -------------------------------------

def reconcile_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reconcile_payments(t["shop_orders"], t["order_items"], t["shipments"], t["payments"])


def delivery_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return delivery_performance(t["shipments"], t["shop_orders"], t["zip_areas"], t["order_returns"])


def stock_reallocation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return stock_reallocation(t["inventory"], t["products"])


RECONCILE_PAYMENTS_SQL = with_ctes(ORDER_ONCE, body="""
SELECT order_id, COALESCE(o.order_status = 'cancelled', false) AS cancelled,
  COALESCE(l.due, 0) + COALESCE(s.shipping_fee, 0) AS expected, p.payment_value AS paid, paid - expected AS difference,
  CASE WHEN o.here IS NULL THEN 'no_order' WHEN paid IS NULL THEN 'unpaid' WHEN difference = 0 THEN 'matched'
       WHEN difference < 0 THEN 'underpaid' ELSE 'overpaid' END AS outcome
FROM (SELECT order_id, order_status, true AS here FROM order_once) o
FULL JOIN (SELECT DISTINCT order_id, payment_value FROM payments) p USING (order_id)
LEFT JOIN (SELECT order_id, sum(unit_price * quantity) AS due FROM order_items GROUP BY order_id) l USING (order_id)
LEFT JOIN (SELECT DISTINCT order_id, shipping_fee FROM shipments) s USING (order_id)""")

DELIVERY_PERFORMANCE_SQL = with_ctes(ORDER_ONCE, body="""
SELECT COALESCE(z.region, 'unknown') AS region, CAST(year(o.order_date) AS INTEGER) AS year,
  count(*) AS shipments, count(days) AS delivered, avg(days) AS mean_days,
  quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days,
  100.0 * count(days) FILTER (late) / NULLIF(count(days), 0) AS late_return_pct
FROM (SELECT s.order_id, CASE WHEN o.order_date <= ship_date AND ship_date <= delivery_date
        THEN delivery_date - o.order_date END AS days,
        s.order_id IN (SELECT order_id FROM order_returns
          WHERE lower(trim(return_reason)) = 'late_delivery' AND order_id IS NOT NULL) AS late
      FROM (SELECT DISTINCT * FROM shipments) s JOIN order_once o ON s.order_id = o.order_id) d
JOIN order_once o ON d.order_id = o.order_id LEFT JOIN zip_areas z ON o.zip = z.zip
WHERE o.order_date IS NOT NULL GROUP BY ALL""")

STOCK_REALLOCATION_SQL = """
WITH i AS (SELECT DISTINCT snapshot_date, product_id, greatest(COALESCE(stock_on_hand, 0), 0) AS stock,
  greatest(COALESCE(units_sold, 0), 0) AS sold, max(snapshot_date) OVER () AS latest FROM inventory),
l AS (SELECT p.product_id, p.category, max(stock) FILTER (snapshot_date = latest) AS stock, sum(sold) AS recent_sales
  FROM i JOIN products p ON i.product_id = p.product_id
  WHERE p.category IS NOT NULL AND datediff('month', snapshot_date, latest) < 12 GROUP BY p.product_id, p.category
  HAVING bool_or(snapshot_date = latest))
SELECT product_id, category, stock, recent_sales,
  CAST(sum(stock) OVER c AS DOUBLE) * recent_sales / NULLIF(sum(recent_sales) OVER c, 0) AS fair_stock,
  fair_stock - stock AS move
FROM l WINDOW c AS (PARTITION BY category)"""
