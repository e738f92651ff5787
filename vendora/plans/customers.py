"""Customer value and basket questions: whom to win back, which channel brings
valuable customers, and which products sell together.

Scale notes. Scores compare every customer with all others without ranking them
in one task: equal values are counted first, the counts are sorted over many
tasks, and only the four cut values of each measure return to the customers.
Baskets are paired by order, so the work is the number of product pairs bought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendora.functions.columns import dec, is_value, safe_ratio
from vendora.functions.dates import month_offset
from vendora.plans.marts import order_totals, orders_once
from vendora.plans.sqlparts import ORDER_COHORT, ORDER_FACT, ORDER_ONCE, with_ctes
from vendora.session import cut_lineage
from vendora.sources.tables import load_tables

SCORES = 5
COMPLETE_MONTHS = 12


def score_cuts(values: DataFrame, scores: int = SCORES) -> DataFrame:
    """Per measure, the smallest value of each score from 2 up, as an array.

    ``values`` has (measure, value). A value earns score s + 1 when more than
    s / ``scores`` of all rows are no larger than it.
    """
    counts = cut_lineage(values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
                         .repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("measure").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (counts.groupBy("measure", "part").agg(F.sum("n").alias("rows"))
             .select("measure", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"),
                     F.sum("rows").over(Window.partitionBy("measure")).alias("total")))
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("measure", "part").orderBy("value"))
    ranked = counts.join(parts, ["measure", "part"]).withColumn("reached", reached)
    return ranked.groupBy("measure").agg(F.array(*[
        F.min(F.when(F.col("reached") * scores > F.col("total") * s, F.col("value"))) for s in range(1, scores)
    ]).alias("cuts"))


def customer_rfm(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Days since the last order, orders and money spent per customer, each
    scored from 1 (worst) to 5 (best) against all customers; equal values get
    equal scores. Cancelled orders and those without customer or date are left
    out."""
    spent = order_items.groupBy("order_id").agg(F.sum(F.col("unit_price") * F.col("quantity")).alias("spent"))
    orders = orders_once(shop_orders).where(~is_value("order_status", "cancelled")
                                            & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    customers = cut_lineage(orders.join(spent, "order_id", "left").groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("frequency"),
        dec(F.coalesce(F.sum("spent"), F.lit(0))).alias("monetary")))
    latest = customers.agg(F.max("last_order").alias("latest"))
    rated = customers.crossJoin(F.broadcast(latest)).withColumn("recency_days", F.datediff("latest", "last_order"))
    measures = {"recency": -F.col("recency_days"), "frequency": F.col("frequency"), "monetary": F.col("monetary")}
    values = rated.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), dec(value).alias("value")) for name, value in measures.items()])))
    cuts = score_cuts(values).groupBy().agg(*[
        F.max(F.when(F.col("measure") == name, F.col("cuts"))).alias(f"{name}_cuts") for name in measures])
    return rated.crossJoin(F.broadcast(cuts)).select(
        "customer_id", "recency_days", "frequency", "monetary",
        *[sum((F.when(dec(value) >= F.col(f"{name}_cuts")[i], 1).otherwise(0) for i in range(SCORES - 1)), F.lit(1))
          .alias(f"{name}_score") for name, value in measures.items()])


def first_year_value(shop_orders: DataFrame, totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and profit of each customer's first twelve calendar months by
    acquisition channel and first-order year. Only customers whose twelve
    months are complete in the data count; cancelled orders bring nothing.
    ``totals`` are the summed lines per order."""
    orders = orders_once(shop_orders)
    latest = orders.agg(F.max("order_date").alias("latest"))
    dated = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    first = (dated.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
             .crossJoin(F.broadcast(latest))
             .where(month_offset("latest", "first_order_date") >= COMPLETE_MONTHS))
    sales = (dated.where(~is_value("order_status", "cancelled")).join(totals, "order_id")
             .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
             .agg(F.sum("order_revenue").alias("revenue"), F.sum("order_gp").alias("profit")))
    in_year = month_offset("month", "first_order_date") < COMPLETE_MONTHS
    channels = customers.dropDuplicates(["customer_id"]).select("customer_id", "acquisition_channel")
    per_customer = (first.join(sales, "customer_id", "left").groupBy("customer_id", "first_order_date")
                    .agg(F.sum(F.when(in_year, F.col("revenue"))).alias("revenue"),
                         F.sum(F.when(in_year, F.col("profit"))).alias("profit")))
    return (per_customer.join(channels, "customer_id", "left")
            .groupBy(F.coalesce("acquisition_channel", F.lit("unknown")).alias("acquisition_channel"),
                     F.year("first_order_date").alias("cohort_year"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 dec(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue"),
                 dec(F.coalesce(F.sum("profit"), F.lit(0))).alias("profit"))
            .withColumns({"revenue_per_customer": safe_ratio("revenue", "customers"),
                          "profit_per_customer": safe_ratio("profit", "customers")}))


def product_affinity(order_items: DataFrame) -> DataFrame:
    """Every pair of products that share a basket: common baskets, support,
    confidence both ways and lift over chance."""
    baskets = cut_lineage(order_items.select("order_id", "product_id").distinct())
    sizes = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    total = baskets.agg(F.count_distinct("order_id").alias("total"))
    pairs = (baskets.withColumnRenamed("product_id", "product_a")
             .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    return (pairs.join(sizes.toDF("product_a", "baskets_a"), "product_a")
            .join(sizes.toDF("product_b", "baskets_b"), "product_b")
            .crossJoin(F.broadcast(total))
            .select("product_a", "product_b", "orders", safe_ratio("orders", "total").alias("support"),
                    safe_ratio("orders", "baskets_a").alias("confidence_ab"),
                    safe_ratio("orders", "baskets_b").alias("confidence_ba"),
                    (safe_ratio("orders", "baskets_a") / safe_ratio("baskets_b", "total")).alias("lift")))


# --- jobs over a folder of raw tables -------------------------------------

def customer_rfm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return customer_rfm(t["shop_orders"], t["order_items"])


def first_year_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return first_year_value(t["shop_orders"], order_totals(t["order_items"], t["products"]), t["customers"])


def product_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_affinity(load_tables(spark, data_dir)["order_items"])


_RATED = """c AS (SELECT customer_id, max(order_date) AS last_order, count(*) AS frequency, sum(order_revenue) AS monetary
  FROM order_fact WHERE NOT cancelled AND customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id),
r AS (SELECT customer_id, CAST((SELECT max(last_order) FROM c) - last_order AS INTEGER) AS recency_days,
  frequency, monetary FROM c)"""

CUSTOMER_RFM_SQL = with_ctes(ORDER_ONCE, ORDER_FACT, _RATED, body="""
SELECT r.*, CAST((5 * count(*) OVER (ORDER BY recency_days DESC) + n - 1) // n AS INTEGER) AS recency_score,
  CAST((5 * count(*) OVER (ORDER BY frequency) + n - 1) // n AS INTEGER) AS frequency_score,
  CAST((5 * count(*) OVER (ORDER BY monetary) + n - 1) // n AS INTEGER) AS monetary_score
FROM r, (SELECT count(*) AS n FROM r)""")

FIRST_YEAR_VALUE_SQL = with_ctes(ORDER_ONCE, ORDER_FACT, ORDER_COHORT, body="""
SELECT COALESCE(u.acquisition_channel, 'unknown') AS acquisition_channel, h.cohort_year,
  count(DISTINCT h.customer_id) AS customers,
  COALESCE(sum(f.order_revenue) FILTER (h.months_offset < 12 AND NOT f.cancelled), 0) AS revenue,
  COALESCE(sum(f.order_gp) FILTER (h.months_offset < 12 AND NOT f.cancelled), 0) AS profit,
  CAST(revenue AS DOUBLE) / customers AS revenue_per_customer, CAST(profit AS DOUBLE) / customers AS profit_per_customer
FROM order_cohort h JOIN order_fact f ON h.order_id = f.order_id
LEFT JOIN (SELECT DISTINCT customer_id, acquisition_channel FROM customers) u ON h.customer_id = u.customer_id
WHERE datediff('month', h.first_order_date, (SELECT max(order_date) FROM shop_orders)) >= 12
GROUP BY ALL""")

PRODUCT_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items),
s AS (SELECT product_id, CAST(count(*) AS DOUBLE) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, orders, orders / t.n AS support, orders / a.n AS confidence_ab,
  orders / c.n AS confidence_ba, orders * t.n / (a.n * c.n) AS lift
FROM p JOIN s a ON a.product_id = product_a JOIN s c ON c.product_id = product_b,
  (SELECT CAST(count(DISTINCT order_id) AS DOUBLE) AS n FROM b) t"""
