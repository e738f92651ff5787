"""Marts: the line, order, return, daily and cohort tables every analysis
starts from.

Scale notes. Child tables are aggregated to the order grain before they are
joined to orders, so joins never fan out. Dimension tables (products,
promotions, zip areas) are joined by key; Spark broadcasts them when their
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls
back to a sort-merge join otherwise, and adaptive execution splits skewed
partitions (the best-selling product, lines without a promotion, heavy
customers). Per-customer first-order dates are an aggregate joined back, not
a window, so a customer with millions of orders is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.functions.columns import clean_text, dec, is_value, safe_ratio
from vendora.functions.dates import month_offset
from vendora.operators.relational import one_per_key
from vendora.plans.sqlparts import (DAILY, DAILY_FUNNEL, LINE_FACT, ORDER_COHORT, ORDER_FACT,
                                    ORDER_ONCE, RETURN_FACT, with_ctes)
from vendora.sources.tables import load_tables
from vendora.sources.writers import write_table


def orders_once(shop_orders: DataFrame) -> DataFrame:
    """One row per order_id, with status and payment method trimmed and
    lower-cased."""
    return (one_per_key(shop_orders, ["order_id"])
            .withColumns({"order_status": clean_text("order_status"),
                          "payment_method": clean_text("payment_method")}))


def line_measures(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with product cogs, revenue and gross profit.

    revenue = unit_price * quantity; gross_profit = revenue - cogs * quantity.
    """
    prods = products.select("product_id", "category", "segment", "size", "cogs")
    revenue = F.col("unit_price") * F.col("quantity")
    return (order_items.join(prods, "product_id", "left")
            .withColumns({
                "revenue": revenue,
                "gross_profit": dec(revenue - F.col("cogs") * F.col("quantity")),
            }))


def line_facts(order_items: DataFrame, shop_orders: DataFrame, products: DataFrame,
               promotions: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Order-line mart: every stored line with its order, product, promotion
    (by promo_id) and region, plus revenue, gross profit, discount rate and
    promotion use. Lines whose order, product, promotion or zip is unknown
    keep nulls there; cancelled orders are kept."""
    orders = (orders_once(shop_orders)
              .join(zip_areas.select("zip", "region"), "zip", "left")
              .select("order_id", "order_date", "order_status", "payment_method", "region"))
    promos = promotions.select("promo_id", "promo_type", "promo_channel")
    # Only this join moves the lines, so they meet their orders while they are narrow. A task holds
    # one row for each of its orders, however many lines they have, and sorts no lines.
    placed = (order_items.select("order_id", "product_id", "quantity", "unit_price", "discount_amount", "promo_id")
              .join(orders.hint("shuffle_hash"), "order_id", "left"))
    lines = line_measures(placed, products).join(promos, "promo_id", "left")
    return lines.select(
        "order_id", "product_id", "quantity", "unit_price", "discount_amount", "promo_id",
        "order_date", "order_status", "payment_method", "category", "segment", "size", "cogs",
        "promo_type", "promo_channel", "region", "revenue", "gross_profit",
        safe_ratio("discount_amount", F.col("revenue") + F.col("discount_amount")).alias("discount_rate"),
        F.col("promo_id").isNotNull().alias("promo_used"),
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
    )


def return_facts(order_returns: DataFrame, products: DataFrame) -> DataFrame:
    """Return mart: one row per return_id with a trimmed, lower-cased reason
    and the product's category, segment and size."""
    prods = products.select("product_id", "category", "segment", "size")
    return (one_per_key(order_returns, ["return_id"])
            .withColumn("return_reason", clean_text("return_reason"))
            .join(prods, "product_id", "left")
            .select("return_id", "order_id", "product_id", "return_date", "return_reason",
                    "return_quantity", "refund_amount", "category", "segment", "size"))


def order_totals(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Summed line revenue and gross profit per order_id that has lines."""
    return (line_measures(order_items.select("order_id", "product_id", "quantity", "unit_price"), products)
            .groupBy("order_id")
            .agg(F.sum("revenue").alias("order_revenue"), F.sum("gross_profit").alias("order_gp")))


def order_facts(shop_orders: DataFrame, order_items: DataFrame, products: DataFrame,
                order_returns: DataFrame) -> DataFrame:
    """Order mart: every distinct order with its summed line revenue and gross
    profit, return count and refunds (0 when absent) and outcome flags."""
    per_order_lines = order_totals(order_items, products)
    # Copies of a return name the same order; with it in the key, tables stored by order stay where they are.
    per_order_returns = (one_per_key(order_returns.select("return_id", "order_id", "refund_amount"),
                                     ["order_id", "return_id"])
                         .groupBy("order_id")
                         .agg(F.count(F.lit(1)).alias("return_lines"),
                              F.sum("refund_amount").alias("refund_amount")))
    zero = F.lit(0)
    return (orders_once(shop_orders)
            .join(per_order_lines, "order_id", "left")
            .join(per_order_returns, "order_id", "left")
            .select("order_id", "customer_id", "order_date", "order_status", "payment_method",
                    "device_type", "order_source",
                    dec(F.coalesce("order_revenue", zero)).alias("order_revenue"),
                    dec(F.coalesce("order_gp", zero)).alias("order_gp"),
                    F.coalesce("return_lines", zero).cast("bigint").alias("return_lines"),
                    dec(F.coalesce("refund_amount", zero)).alias("refund_amount"),
                    is_value("order_status", "cancelled").alias("cancelled"),
                    (F.coalesce("return_lines", zero) > 0).alias("returned")))


def daily_series(daily_revenue: DataFrame) -> DataFrame:
    """The finance daily series with exact repeated rows counted once."""
    return daily_revenue.select("date", "revenue", "cogs").distinct()


def daily_funnel(daily_revenue: DataFrame, web_traffic: DataFrame,
                 shop_orders: DataFrame) -> DataFrame:
    """Daily mart: revenue beside summed web sessions, visitors and page views
    (null without traffic), distinct orders of the day (0 when none),
    conversion (orders per visitor) and revenue per order."""
    traffic = (web_traffic.select("date", "sessions", "unique_visitors", "page_views",
                                  "bounce_rate", "avg_session_duration_sec", "traffic_source")
               .distinct()
               .groupBy("date")
               .agg(F.sum("sessions").alias("sessions"),
                    F.sum("unique_visitors").alias("unique_visitors"),
                    F.sum("page_views").alias("page_views")))
    orders = (one_per_key(shop_orders.select("order_id", "order_date"), ["order_id"])
              .groupBy(F.col("order_date").alias("date"))
              .agg(F.count(F.lit(1)).alias("orders")))
    return (daily_series(daily_revenue)
            .join(traffic, "date", "left")
            .join(orders, "date", "left")
            .select("date", "revenue", "cogs", "sessions", "unique_visitors", "page_views",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))
            .withColumns({"conversion_proxy": safe_ratio("orders", "unique_visitors"),
                          "aov": safe_ratio("revenue", "orders")}))


def order_cohorts(shop_orders: DataFrame) -> DataFrame:
    """Each distinct order with a customer and a date, tagged with the
    customer's first order date, cohort year, order year and whole calendar
    months since the first order's month."""
    orders = (one_per_key(shop_orders.select("order_id", "customer_id", "order_date"), ["order_id"])
              .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()))
    first = orders.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    return (orders.join(first, "customer_id")
            .select("order_id", "customer_id", "order_date", "first_order_date",
                    F.year("first_order_date").alias("cohort_year"),
                    F.year("order_date").alias("order_year"),
                    month_offset("order_date", "first_order_date").alias("months_offset")))


# --- jobs over a folder of raw tables -------------------------------------

def line_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return line_facts(t["order_items"], t["shop_orders"], t["products"], t["promotions"],
                      t["zip_areas"])


def order_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return order_facts(t["shop_orders"], t["order_items"], t["products"], t["order_returns"])


def return_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return return_facts(t["order_returns"], t["products"])


def daily_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return daily_funnel(t["daily_revenue"], t["web_traffic"], t["shop_orders"])


def order_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return order_cohorts(t["shop_orders"])


def write_marts(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the line, order and daily marts as tables in folders of ``out_path``."""
    for name, job in (("line_facts", line_facts_job), ("order_facts", order_facts_job), ("daily_funnel", daily_funnel_job)):
        write_table(job(spark, data_dir), f"{out_path}/{name}")


LINE_FACTS_SQL = with_ctes(ORDER_ONCE, LINE_FACT, body="SELECT * FROM line_fact")
ORDER_FACTS_SQL = with_ctes(ORDER_ONCE, ORDER_FACT, body="SELECT * FROM order_fact")
RETURN_FACTS_SQL = with_ctes(RETURN_FACT, body="SELECT * FROM return_fact")
DAILY_FUNNEL_SQL = with_ctes(ORDER_ONCE, DAILY, DAILY_FUNNEL, body="SELECT * FROM daily_funnel")
ORDER_COHORTS_SQL = with_ctes(ORDER_ONCE, ORDER_COHORT, body="SELECT * FROM order_cohort")
