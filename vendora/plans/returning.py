"""What returns tell: refunds that no purchase explains, and the size that customers buy after a wrong one.

Scale notes. Returns and lines are summed per order and product before they
meet. A customer's purchases and returns are reduced to one row a day before
they are put in order, so no customer is more than a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendora.functions.columns import clean_text, col, dec, is_value
from vendora.operators.relational import one_per_key
from vendora.plans.marts import orders_once
from vendora.plans.sqlparts import ORDER_ONCE, RETURN_FACT, with_ctes
from vendora.sources.tables import load_tables

#: Clothing sizes, smallest first.
SIZES = ("S", "M", "L", "XL")


def size_rank(size) -> Column:
    """Place of a clothing size from small to large, from 1; null for other sizes."""
    place = F.array_position(F.array(*map(F.lit, SIZES)), col(size))
    return F.when(place > 0, place.cast("int"))


def reconcile_refunds(order_returns: DataFrame, order_items: DataFrame) -> DataFrame:
    """What was returned and refunded of each product of an order, against the lines that bought it.

    The outcome is the first that applies of no_purchase, too_many_units,
    no_price, over_refunded, under_refunded and matched; refunds are held
    against the highest and lowest price paid. Missing amounts count as 0, and
    returns without an order or product match no line. Amounts are exact.
    """
    keys = ["order_id", "product_id"]

    def total(name: str) -> Column:
        return F.sum(F.coalesce(F.col(name), F.lit(0)))

    returned = (one_per_key(order_returns, ["return_id"]).groupBy(*keys)
                .agg(total("return_quantity").alias("returned_units"), dec(total("refund_amount")).alias("refunded")))
    bought = (order_items.groupBy(*keys)
              .agg(total("quantity").alias("bought_units"), F.min("unit_price").alias("lowest"), F.max("unit_price").alias("highest")))
    units, refunded = F.col("returned_units"), F.col("refunded")
    outcome = (F.when(F.col("bought_units").isNull(), "no_purchase").when(units > F.col("bought_units"), "too_many_units")
               .when(F.col("highest").isNull(), "no_price").when(refunded > units * F.col("highest"), "over_refunded")
               .when(refunded < units * F.col("lowest"), "under_refunded").otherwise("matched"))
    return returned.join(bought, keys, "left").select(*keys, "returned_units", "bought_units", "refunded", outcome.alias("outcome"))


def size_exchanges(order_returns: DataFrame, shop_orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Returns for a wrong size by category, segment and size, and whether the customer's next purchase there is larger or smaller.

    The next purchase is all that the customer orders in the category and
    segment on the first later day with such an order. It may hold both larger
    and smaller sizes, or neither. Cancelled orders are no purchases.
    """
    group = ["category", "segment"]
    sized = (products.select("product_id", *group, "size", size_rank("size").alias("rank"))
             .where("category is not null and segment is not null and rank is not null"))
    orders = (orders_once(shop_orders.select("order_id", "customer_id", "order_date", "order_status", "payment_method"))
              .where("customer_id is not null and order_date is not null"))
    key = ["customer_id", *group]
    returns = (one_per_key(order_returns, ["return_id"]).where(clean_text("return_reason") == "wrong_size")
               .join(sized, "product_id").join(orders, "order_id").where("return_date >= order_date")
               .groupBy(*key, F.col("return_date").alias("date"), "size", "rank").agg(F.count(F.lit(1)).alias("returns")))
    bought = (order_items.select("order_id", "product_id").join(sized, "product_id")
              .join(orders.where(~is_value("order_status", "cancelled")), "order_id")
              .join(returns.select("customer_id").distinct(), "customer_id", "left_semi")
              .groupBy(*key, F.col("order_date").alias("date"))
              .agg(F.struct(F.min("rank").alias("smallest"), F.max("rank").alias("largest")).alias("purchase")))
    # From the latest day back, the last purchase seen before a return's own day is the next one in time.
    later = (Window.partitionBy(*key).orderBy(F.unix_date("date").desc()).rangeBetween(Window.unboundedPreceding, -1))
    following = (returns.unionByName(bought, allowMissingColumns=True)
                 .withColumn("next", F.last("purchase", ignorenulls=True).over(later)).where("returns is not null"))

    def counted(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("returns")).otherwise(0))

    return (following.groupBy(*group, "size")
            .agg(F.sum("returns").alias("returns"), counted(F.col("next").isNotNull()).alias("rebought"),
                 counted(F.col("next.largest") > F.col("rank")).alias("larger"),
                 counted(F.col("next.smallest") < F.col("rank")).alias("smaller")))


def reconcile_refunds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reconcile_refunds(t["order_returns"], t["order_items"])


def size_exchanges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return size_exchanges(t["order_returns"], t["shop_orders"], t["order_items"], t["products"])


# --- the same questions as DuckDB SQL, for tests --------------------------

RECONCILE_REFUNDS_SQL = """
WITH r AS (SELECT order_id, product_id, CAST(sum(coalesce(return_quantity, 0)) AS BIGINT) AS returned_units,
             CAST(sum(coalesce(refund_amount, 0)) AS DECIMAL(38,2)) AS refunded
           FROM (SELECT DISTINCT * FROM order_returns) GROUP BY ALL)
SELECT r.order_id, r.product_id, returned_units,
  CASE WHEN count(i.order_id) > 0 THEN CAST(sum(coalesce(quantity, 0)) AS BIGINT) END AS bought_units, refunded,
  CASE WHEN bought_units IS NULL THEN 'no_purchase' WHEN returned_units > bought_units THEN 'too_many_units'
       WHEN count(unit_price) = 0 THEN 'no_price' WHEN refunded > returned_units * max(unit_price) THEN 'over_refunded'
       WHEN refunded < returned_units * min(unit_price) THEN 'under_refunded' ELSE 'matched' END AS outcome
FROM r LEFT JOIN order_items i ON r.order_id = i.order_id AND r.product_id = i.product_id
GROUP BY r.order_id, r.product_id, returned_units, refunded"""

SIZE_EXCHANGES_SQL = with_ctes(ORDER_ONCE, RETURN_FACT, """sized AS (
  SELECT *, list_position(['S', 'M', 'L', 'XL'], size) AS rank FROM products
  WHERE size IN ('S', 'M', 'L', 'XL') AND category IS NOT NULL AND segment IS NOT NULL)""", """purchase AS (
  SELECT customer_id, category, segment, order_date, rank FROM order_items JOIN sized USING (product_id)
  JOIN order_once USING (order_id) WHERE order_status IS DISTINCT FROM 'cancelled')""", """wrong AS (
  SELECT return_id, customer_id, s.category, s.segment, s.size, rank, return_date,
    (SELECT min(p.order_date) FROM purchase p WHERE p.customer_id = o.customer_id AND p.category = s.category
       AND p.segment = s.segment AND p.order_date > r.return_date) AS next_date
  FROM return_fact r JOIN sized s USING (product_id) JOIN order_once o USING (order_id)
  WHERE return_reason = 'wrong_size' AND customer_id IS NOT NULL AND return_date >= order_date)""", """judged AS (
  SELECT w.return_id, w.category, w.segment, w.size, bool_or(p.rank IS NOT NULL) AS again,
    coalesce(bool_or(p.rank > w.rank), false) AS up, coalesce(bool_or(p.rank < w.rank), false) AS down
  FROM wrong w LEFT JOIN purchase p ON p.customer_id = w.customer_id AND p.category = w.category
    AND p.segment = w.segment AND p.order_date = w.next_date GROUP BY ALL)""", body="""
SELECT category, segment, size, count(*) AS returns, count(*) FILTER (again) AS rebought, count(*) FILTER (up) AS larger,
  count(*) FILTER (down) AS smaller FROM judged GROUP BY ALL""")
