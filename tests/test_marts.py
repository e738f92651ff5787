import contextlib
import datetime as dt
import io

import pytest

from tests.compare import assert_same
from vendora.plans import marts

CASES = [
    (marts.line_facts_job, marts.LINE_FACTS_SQL),
    (marts.order_facts_job, marts.ORDER_FACTS_SQL),
    (marts.return_facts_job, marts.RETURN_FACTS_SQL),
    (marts.daily_funnel_job, marts.DAILY_FUNNEL_SQL),
    (marts.order_cohorts_job, marts.ORDER_COHORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_mart_matches_sql(spark, job, sql, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_lines_are_moved_while_they_are_narrow(spark, tiny):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        marts.line_facts_job(spark, tiny).explain()
    joins = [x for x in plan.getvalue().splitlines() if "Join" in x]
    moved = next(n for n, x in enumerate(joins) if "ShuffledHashJoin [order_id" in x)
    # What a join reads stands below it: products and promotions come after the orders.
    assert [x for x in joins[:moved] if "[product_id" in x] and [x for x in joins[:moved] if "[promo_id" in x]
    assert not [x for x in joins[moved:] if "[product_id" in x or "[promo_id" in x]


def test_lines_without_their_order_product_or_promotion_stay(spark):
    """Made-up rows: a repeated order without a zip, a line of an unknown order, and a line stored twice."""
    order = (1, dt.date(2021, 5, 4), " Shipped ", None, None)
    orders = spark.createDataFrame([order, order], "order_id long, order_date date, order_status string, payment_method string, zip long")
    items = spark.createDataFrame(
        [(1, 7, 2, 5, 0, None)] * 2 + [(9, 8, None, 5, None, "gone"), (None, None, 1, 0, 0, "P")],
        "order_id long, product_id long, quantity long, unit_price int, discount_amount int, promo_id string")
    products = spark.createDataFrame([(7, "Casual", None, "M", 3)], "product_id long, category string, segment string, size string, cogs int")
    promos = spark.createDataFrame([("P", "fixed", None)], "promo_id string, promo_type string, promo_channel string")
    zips = spark.createDataFrame([(5, "East")], "zip long, region string")
    rows = [(r.order_id, r.order_status, r.category, r.promo_type, r.region, r.revenue, r.gross_profit, r.discount_rate, r.year)
            for r in marts.line_facts(items, orders, products, promos, zips).collect()]
    assert sorted(rows, key=str) == sorted(
        [(1, "shipped", "Casual", None, None, 10, 4, 0, 2021)] * 2
        + [(9, None, None, None, None, None, None, None, None), (None, None, None, "fixed", None, 0, None, None, None)], key=str)
