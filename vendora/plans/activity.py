"""Active customers by month, quarter and year, from stored months.

A stored month holds each customer who ordered in it, with the month of the
order before. Within a window of months, a customer is counted in the first
month they were active in: the one whose previous month lies before the window.
So windows of any length are sums over a few counts for each month and gap,
exact, without comparing customers again. A new month reads its own orders and
the stored months.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendora.operators.relational import one_per_key
from vendora.plans.sqlparts import ORDER_ONCE, with_ctes
from vendora.session import new_folder
from vendora.sources.tables import load_tables

#: Months in each window; None is all months so far.
WINDOWS = {"active_1": 1, "active_3": 3, "active_12": 12, "active_ever": None}
MONTH_SCHEMA = "region string, customer_id bigint, previous date, month date"


def stored_months(spark: SparkSession, path: str) -> DataFrame:
    """(region, customer_id, previous, month) of the months stored in ``path``; empty if there are none yet."""
    try:
        return spark.read.schema(MONTH_SCHEMA).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MONTH_SCHEMA)


def add_months(shop_orders: DataFrame, zip_areas: DataFrame, path: str) -> None:
    """Store in ``path`` the months that follow its last one; orders of stored months are not read again.

    Orders without customer or date are left out. Each order counts for the
    region of its zip ('unknown' without one) and for the region 'all'.
    """
    spark = shop_orders.sparkSession
    known = stored_months(spark, path)
    last = known.agg(F.max("month")).first()[0]
    dated = shop_orders.where("customer_id is not null and order_date is not null")
    if last is not None:
        dated = dated.where(F.col("order_date") > F.last_day(F.lit(last)))
    region = F.coalesce("region", F.lit("unknown"))
    active = (dated.select("customer_id", "zip", F.trunc("order_date", "month").alias("month")).distinct()
              .join(one_per_key(zip_areas.select("zip", "region"), ["zip"]), "zip", "left")
              .select("customer_id", "month", F.explode(F.array(region, F.lit("all"))).alias("region")).distinct())
    before = known.groupBy("region", "customer_id").agg(F.max("month").alias("stored"))
    in_time = Window.partitionBy("region", "customer_id").orderBy("month")
    (active.join(before, ["region", "customer_id"], "left")
     .withColumn("previous", F.coalesce(F.lag("month").over(in_time), "stored"))
     .select("region", "customer_id", "previous", "month")
     .repartition("month", F.pmod(F.xxhash64("customer_id"), F.lit(16)))
     .write.mode("append").partitionBy("month").parquet(path))


def active_customers(months: DataFrame) -> DataFrame:
    """Distinct customers of each region in the 1, 3, 12 and all months up to each month, from stored months."""
    def number(month) -> Column:
        return (F.year(month) * 12 + F.month(month)).cast("int")

    counts = (months.groupBy("region", number("month").alias("month"), number("previous").alias("previous"))
              .agg(F.count(F.lit(1)).alias("customers")))
    span = months.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    counts = counts.crossJoin(F.broadcast(span.select(number("last").alias("last"))))

    def covered(window: int | None) -> Column:
        """Months whose window has this activity as the customer's first."""
        start = F.col("month") if window is None else F.greatest("month", F.col("previous") + window)
        end = F.col("last") if window is None else F.least("last", F.col("month") + window - 1)
        new = F.col("previous").isNull() if window is None else F.lit(True)
        return F.when(new & (start <= end), F.sequence(start, end))

    parts = [counts.select("region", F.explode(covered(window)).alias("number"), F.lit(name).alias("name"), "customers")
             for name, window in WINDOWS.items()]
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    wide = (total.groupBy("region", "number")
            .agg(*[F.sum(F.when(F.col("name") == name, F.col("customers"))).alias(name) for name in WINDOWS]))
    spine = (months.select("region").distinct().crossJoin(F.broadcast(span.where("first is not null")))
             .select("region", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    return (spine.withColumn("number", number("month")).join(wide, ["region", "number"], "left")
            .select("region", "month", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in WINDOWS]))


def active_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    path = new_folder(spark, "active-months")
    add_months(t["shop_orders"], t["zip_areas"], path)
    return active_customers(stored_months(spark, path))


def _active(months: str) -> str:
    return (f"(SELECT count(DISTINCT customer_id) FROM placed p WHERE p.region = s.region AND p.month <= s.month{months})")


ACTIVE_CUSTOMERS_SQL = with_ctes(ORDER_ONCE, """own AS (
  SELECT customer_id, coalesce(region, 'unknown') AS region, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM order_once LEFT JOIN zip_areas USING (zip) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)""", """placed AS (
  SELECT DISTINCT * FROM own UNION SELECT customer_id, 'all', month FROM own)""", """spine AS (
  SELECT region, CAST(m AS DATE) AS month FROM (SELECT DISTINCT region FROM placed),
    (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS m FROM placed))""", body=f"""
SELECT region, month, {_active(" AND p.month = s.month")} AS active_1,
  {_active(" AND p.month > s.month - INTERVAL 3 MONTH")} AS active_3,
  {_active(" AND p.month > s.month - INTERVAL 12 MONTH")} AS active_12, {_active("")} AS active_ever
FROM spine s""")
