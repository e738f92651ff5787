"""Daily orders, cancellations and revenue, kept up to date while orders and lines arrive.

Both tables are read as one stream. Every batch groups its rows by order and
stores them so, with what it adds to each date. Orders and lines that came
earlier are looked up among the stored rows, which take disk but no memory. A
line meets its order whichever comes first, so the order of arrival doesn't
matter and no row is too late. The changes of all batches add up to the result.

After a restart with the same folder the stream goes on where it stopped. A
batch that ran twice is stored twice, but counted once. Each batch reads the
stored rows once, so a few large batches cost less than many small ones.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.functions.columns import clean_text, flag
from vendora.session import checkpoint_dir
from vendora.sources.tables import RAW_SCHEMAS, bind_schema, table_path

CHANGES = "batch long, attempt string, order_date date, orders long, cancelled long, revenue decimal(38,2)"
#: What one batch says of an order. ``placed`` is null as long as only lines have come.
ORDERS = "order_id long, placed long, revenue decimal(38,2), batch long, attempt string"
#: Stands for the day of orders without a date, which belong to no day.
NO_DAY = -1_000_000


def arrivals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(order_id, placed, revenue): one row for every stored order and line.

    ``placed`` is twice the order's day since 1970, plus one if it is cancelled: a
    single number, so that both come from the same copy of an order. Lines
    without an order id belong to none.
    """
    day = F.coalesce(F.unix_date("order_date"), F.lit(NO_DAY))
    placed = 2 * day.cast("long") + flag(clean_text("order_status") == "cancelled").cast("long")
    value = F.coalesce(F.col("unit_price") * F.col("quantity"), F.lit(0)).cast("decimal(38,2)")
    return (orders.select("order_id", placed.alias("placed"), F.lit(0).cast("decimal(38,2)").alias("revenue"))
            .unionByName(lines.where("order_id is not null")
                         .select("order_id", F.lit(None).cast("long").alias("placed"), value.alias("revenue"))))


def _counted(spark: SparkSession, path: str) -> DataFrame:
    """The attempt that counts for each stored batch."""
    return (spark.read.schema(CHANGES).parquet(f"{path}/changes")
            .groupBy("batch").agg(F.min("attempt").alias("attempt")))


def _earlier(spark: SparkSession, path: str, batch: int) -> DataFrame | None:
    """Stored rows by order of all batches before ``batch``."""
    try:
        counted = _counted(spark, path).where(F.col("batch") < batch)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return spark.read.schema(ORDERS).parquet(f"{path}/orders").join(F.broadcast(counted), ["batch", "attempt"], "left_semi")


def order_changes(new: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """(order_date, orders, cancelled, revenue) that rows by order add to each date, given those of earlier batches."""
    rows = new.select("order_id", "placed", "revenue", F.lit(None).cast("long").alias("known"),
                      F.lit(0).cast("decimal(38,2)").alias("waiting"))
    if earlier is not None:
        ids = new.select(F.col("order_id").alias("id"))
        met = earlier.join(ids, F.col("order_id").eqNullSafe(F.col("id")), "left_semi").groupBy("order_id").agg(
            F.min_by("placed", F.when(F.col("placed").isNotNull(), F.col("batch"))).alias("known"),
            F.sum("revenue").cast("decimal(38,2)").alias("waiting"))
        rows = rows.drop("known", "waiting").join(
            met.withColumnRenamed("order_id", "id"), F.col("order_id").eqNullSafe(F.col("id")), "left")
    first = F.col("known").isNull()
    placed = F.coalesce("known", "placed")
    # Lines that waited for their order count with it.
    revenue = F.col("revenue") + F.when(first, F.coalesce("waiting", F.lit(0))).otherwise(0)
    return (rows.select(F.floor(placed / 2).alias("day"), F.when(first, 1).otherwise(0).alias("orders"),
                        F.when(first, F.pmod(placed, F.lit(2))).otherwise(0).alias("cancelled"), revenue.alias("revenue"))
            .where(F.col("day") != NO_DAY).groupBy("day")
            .agg(*[F.sum(c).alias(c) for c in ("orders", "cancelled", "revenue")])
            .select(F.date_from_unix_date(F.col("day").cast("int")).alias("order_date"), "orders", "cancelled",
                    F.col("revenue").cast("decimal(38,2)").alias("revenue")))


def follow_orders(orders: DataFrame, lines: DataFrame, path: str) -> None:
    """Read two streams up to their present end and store all changes in the folder ``path``.

    Call it again with the same folder to go on.
    """
    spark = orders.sparkSession

    def add(rows: DataFrame, batch: int) -> None:
        attempt = uuid.uuid4().hex
        mark = [F.lit(batch).cast("long").alias("batch"), F.lit(attempt).alias("attempt")]
        (rows.groupBy("order_id").agg(F.min("placed").alias("placed"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
         .select("*", *mark).write.mode("append").parquet(f"{path}/orders"))
        new = (spark.read.schema(ORDERS).parquet(f"{path}/orders")
               .where((F.col("batch") == batch) & (F.col("attempt") == attempt)))
        # One row for each date: a single file, so a batch counts as a whole or not at all.
        (order_changes(new, _earlier(spark, path, batch)).select(*mark, "*").repartition(1)
         .write.mode("append").parquet(f"{path}/changes"))

    (arrivals(orders, lines).writeStream.foreachBatch(add).option("checkpointLocation", f"{path}/progress")
     .trigger(availableNow=True).start().awaitTermination())


def daily_orders(spark: SparkSession, path: str) -> DataFrame:
    """One row per order date of the stored changes."""
    changes = spark.read.schema(CHANGES).parquet(f"{path}/changes")
    totals = changes.join(_counted(spark, path), ["batch", "attempt"]).groupBy("order_date").agg(
        F.sum("orders").alias("orders"), F.sum("cancelled").alias("cancelled"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    return totals.withColumn("aov", F.col("revenue").cast("double") / F.col("orders"))


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """A raw Parquet table, a file or a folder of files, as a stream."""
    path = table_path(data_dir, name)
    stored = spark.read.parquet(path).schema
    # A stream takes a single file only as a pattern.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return bind_schema(spark.readStream.schema(stored).option("maxFilesPerTrigger", files_per_batch).parquet(pattern),
                       RAW_SCHEMAS[name])


def live_daily_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the stored orders and lines to their end, in a new folder beside the checkpoints."""
    path = f"{checkpoint_dir(spark)}/daily-orders-{uuid.uuid4().hex}"
    follow_orders(table_stream(spark, data_dir, "shop_orders"), table_stream(spark, data_dir, "order_items"), path)
    return daily_orders(spark, path)


LIVE_DAILY_ORDERS_SQL = """
WITH placed AS (SELECT DISTINCT ON (order_id) order_id, order_date, lower(trim(order_status)) = 'cancelled' AS cancelled
                FROM shop_orders),
     value AS (SELECT order_id, sum(coalesce(unit_price * quantity, 0)) AS revenue FROM order_items GROUP BY 1)
SELECT order_date, count(*) AS orders, count(*) FILTER (WHERE cancelled) AS cancelled,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(revenue), 0) AS DOUBLE) / count(*) AS aov
FROM placed LEFT JOIN value USING (order_id) WHERE order_date IS NOT NULL GROUP BY 1
"""
