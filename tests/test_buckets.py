from tests.compare import assert_same
from vendora.plans import marts
from vendora.sources.buckets import ORDER_TABLES, bucketed_tables, write_bucketed
from vendora.sources.tables import load_tables


def test_orders_join_without_a_shuffle(spark, odd, scratch):
    """The order mart over bucketed tables has the same rows and moves no order."""
    tables = load_tables(spark, odd)
    write_bucketed(tables, scratch, "bucket_test", 4)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # Small tables would be broadcast, which hides how large ones join.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        stored = bucketed_tables(spark, "bucket_test")
        facts = marts.order_facts(stored["shop_orders"], stored["order_items"], tables["products"].hint("broadcast"),
                                  stored["order_returns"])
        joined = stored["shop_orders"].join(stored["payments"], "order_id").join(stored["shipments"], "order_id")
        for rows in (facts, joined):
            plan = rows._jdf.queryExecution().executedPlan().toString()
            assert "Exchange hashpartitioning" not in plan, plan
        assert_same(facts, marts.ORDER_FACTS_SQL, odd)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        for name in ORDER_TABLES:
            spark.sql(f"DROP TABLE bucket_test_{name}")
