"""Order tables that are stored in buckets of their order, so that they join without a shuffle.

Rows of one order lie in the same bucket of every table, sorted by order.
Orders, lines, payments, shipments and returns then meet where they are read,
and so do aggregates by order. It pays for tables that many jobs join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_TABLES = ("shop_orders", "order_items", "payments", "shipments", "order_returns")


def write_bucketed(tables, path: str, prefix: str, buckets: int) -> None:
    """Store the order tables in the folder ``path`` as catalog tables ``prefix``_name.

    Choose ``buckets`` so that one bucket of the largest table fits a task, about 200 MB.
    """
    for name in ORDER_TABLES:
        (tables[name].repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id")
         .option("path", f"{path}/{name}").saveAsTable(f"{prefix}_{name}"))


def bucketed_tables(spark: SparkSession, prefix: str) -> dict[str, DataFrame]:
    """The stored order tables by name."""
    return {name: spark.table(f"{prefix}_{name}") for name in ORDER_TABLES}
