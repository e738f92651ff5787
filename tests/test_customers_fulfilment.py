import pytest

from tests.compare import assert_same
from vendora.plans import customers as c
from vendora.plans import fulfilment as f

CASES = [
    (c.customer_rfm_job, c.CUSTOMER_RFM_SQL),
    (c.first_year_value_job, c.FIRST_YEAR_VALUE_SQL),
    (c.product_affinity_job, c.PRODUCT_AFFINITY_SQL),
    (f.reconcile_payments_job, f.RECONCILE_PAYMENTS_SQL),
    (f.delivery_performance_job, f.DELIVERY_PERFORMANCE_SQL),
    (f.stock_reallocation_job, f.STOCK_REALLOCATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, job, sql, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_equal_customers_share_a_score(spark):
    orders = spark.sql("SELECT id AS order_id, id AS customer_id, DATE'2024-01-01' AS order_date, 'paid' AS order_status, "
                       "'card' AS payment_method FROM range(1, 5) UNION ALL SELECT 9, 4, DATE'2024-01-03', 'paid', 'card'")
    lines = spark.sql("SELECT id AS order_id, 2.50BD AS unit_price, 2L AS quantity FROM range(1, 5)")
    rows = {r.customer_id: tuple(r)[1:] for r in c.customer_rfm(orders, lines).collect()}
    # Three of four customers are equal: 5 * 3 / 4 rounds up to 4.
    assert [rows[i][0] for i in (1, 4)] == [2, 0]
    assert [rows[i][3:] for i in (1, 2, 3, 4)] == [(4, 4, 5)] * 3 + [(5, 5, 5)]


def test_payment_outcomes(spark):
    orders = spark.sql("SELECT id AS order_id, ' Cancelled' AS order_status, 'card' AS payment_method FROM range(1, 5)")
    lines = spark.sql("SELECT id AS order_id, 1.10BD AS unit_price, 3L AS quantity FROM range(1, 5)")
    fees = spark.sql("SELECT 1L AS order_id, 0.70BD AS shipping_fee")
    paid = spark.sql("SELECT * FROM VALUES (1L, 4.00BD), (2L, 3.29BD), (3L, 3.31BD), (7L, 1.00BD) AS t(order_id, payment_value)")
    got = {r.order_id: (r.cancelled, r.outcome) for r in f.reconcile_payments(orders, lines, fees, paid).collect()}
    assert got == {1: (True, "matched"), 2: (True, "underpaid"), 3: (True, "overpaid"), 4: (True, "unpaid"),
                   7: (False, "no_order")}
