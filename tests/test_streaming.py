import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from vendora.sources.tables import load_tables
from vendora.streaming import daily_orders as live


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_sql(spark, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same(live.live_daily_orders_job(spark, data_dir), live.LIVE_DAILY_ORDERS_SQL, data_dir)


def test_any_arrival_and_a_restart(spark, odd, scratch, seed=1):
    """Rows arrive in random order, one file a batch; halfway the stream stops and is started again."""
    tables = load_tables(spark, odd)
    names = ("shop_orders", "order_items")
    for half in (0, 1):
        for name in names:
            rows = tables[name].withColumn("half", F.floor(2 * F.rand(seed)))
            (rows.where(f"half = {half}").drop("half").orderBy(F.rand(seed)).coalesce(1)
             .write.mode("append").option("maxRecordsPerFile", 1 + rows.count() // 3).parquet(f"{scratch}/in/{name}.parquet"))
        live.follow_orders(*[live.table_stream(spark, f"{scratch}/in", name, 1) for name in names], f"{scratch}/out")
    assert_same(live.daily_orders(spark, f"{scratch}/out"), live.LIVE_DAILY_ORDERS_SQL, odd)


def test_batch_that_ran_twice_counts_once(spark, tiny, scratch):
    names = ("shop_orders", "order_items")
    live.follow_orders(*[live.table_stream(spark, tiny, name) for name in names], scratch)
    changes = spark.read.schema(live.CHANGES).parquet(f"{scratch}/changes")
    spark.createDataFrame(changes.withColumn("attempt", F.lit("again")).collect(), live.CHANGES).write.mode("append").parquet(f"{scratch}/changes")
    assert_same(live.daily_orders(spark, scratch), live.LIVE_DAILY_ORDERS_SQL, tiny)


def test_keeps_no_rows_in_memory(spark, tiny, scratch):
    """Spark holds the state of a stream in memory and lists it beside its progress; this stream has none."""
    live.follow_orders(*[live.table_stream(spark, tiny, name) for name in ("shop_orders", "order_items")], scratch)
    assert os.path.isdir(f"{scratch}/progress/commits") and not os.path.exists(f"{scratch}/progress/state")
