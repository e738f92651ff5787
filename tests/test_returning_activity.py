import datetime as dt
import itertools

import numpy as np
import pytest

from tests.compare import assert_same
from vendora.plans import activity, regimes, returning

CASES = [
    (returning.reconcile_refunds_job, returning.RECONCILE_REFUNDS_SQL),
    (returning.size_exchanges_job, returning.SIZE_EXCHANGES_SQL),
    (activity.active_customers_job, activity.ACTIVE_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_sql(spark, job, sql, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_refund_outcomes(spark):
    returns = spark.sql("""SELECT * FROM VALUES ('a', 1L, 1L, 1L, 5.00BD), ('a', 1L, 1L, 1L, 5.00BD), ('b', 1L, 2L, 3L, 1.00BD),
        ('c', 2L, 1L, 1L, 5.01BD), ('d', 2L, 2L, 1L, 3.99BD), ('e', 3L, 1L, 1L, 1.00BD), ('f', 3L, CAST(NULL AS LONG), 1L, 1.00BD)
        AS t(return_id, order_id, product_id, return_quantity, refund_amount)""")
    lines = spark.sql("""SELECT o AS order_id, p AS product_id, 1L AS quantity, IF(o = 3, NULL, price) AS unit_price
        FROM VALUES (1L, 1L), (1L, 2L), (2L, 1L), (2L, 2L), (3L, 1L), (3L, NULL) AS t(o, p),
             VALUES (4.00BD), (5.00BD) AS u(price)""")
    got = {(r.order_id, r.product_id): r.outcome for r in returning.reconcile_refunds(returns, lines).collect()}
    assert got == {(1, 1): "matched", (1, 2): "too_many_units", (2, 1): "over_refunded", (2, 2): "under_refunded",
                   (3, 1): "no_price", (3, None): "no_purchase"}


def test_months_added_one_by_one_equal_all_at_once(spark, scratch):
    day = lambda m, d=5: dt.date(2020 + (m - 1) // 12, (m - 1) % 12 + 1, d)
    rng = np.random.default_rng(3)
    rows = [(i, int(c), int(z), day(int(m))) for i, (c, z, m) in
            enumerate(zip(rng.integers(0, 12, 90), rng.integers(0, 3, 90), rng.choice([1, 2, 3, 5, 9, 15, 16], 90)))]
    orders = spark.createDataFrame(rows, "order_id long, customer_id long, zip long, order_date date")
    zips = spark.createDataFrame([(0, "North"), (1, "South")], "zip long, region string")
    activity.add_months(orders, zips, f"{scratch}/once")
    for month in (1, 3, 9, 16):
        activity.add_months(orders.where(orders.order_date < day(month, 28)), zips, f"{scratch}/steps")
    once, steps = (sorted(activity.active_customers(activity.stored_months(spark, f"{scratch}/{p}")).collect())
                   for p in ("once", "steps"))
    assert once == steps and len(once) == 4 * 16
    seen = {r.month: r.active_3 for r in once if r.region == "all"}
    assert seen[day(5, 1)] == len({c for _, c, _, d in rows if day(3, 1) <= d <= day(5)})
    # Orders of stored months are never read: adding them again changes nothing.
    activity.add_months(orders, zips, f"{scratch}/steps")
    assert sorted(activity.active_customers(activity.stored_months(spark, f"{scratch}/steps")).collect()) == once


def test_no_orders_no_active_customers(spark, scratch):
    orders = spark.createDataFrame([], "order_id long, customer_id long, zip long, order_date date")
    activity.add_months(orders, spark.createDataFrame([], "zip long, region string"), f"{scratch}/none")
    assert activity.active_customers(activity.stored_months(spark, f"{scratch}/none")).count() == 0


def _cost(x, cuts, penalty):
    parts = np.split(x, cuts)
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + len(cuts) * penalty * np.log(len(x)) * np.mean(np.diff(x) ** 2)


@pytest.mark.parametrize("seed", range(8))
def test_cuts_are_the_cheapest_of_all(seed):
    rng = np.random.default_rng(seed)
    x = np.repeat(rng.integers(0, 4, 4), rng.integers(3, 6, 4))
    x = x + rng.normal(0, 0.2, len(x))
    tried = [c for k in range(5) for c in itertools.combinations(range(3, len(x) - 2), k)
             if all(b - a >= 3 for a, b in zip((0, *c), (*c, len(x))))]
    assert regimes.best_cuts(x, 3, 0.5) == min(tried, key=lambda c: (round(_cost(x, list(c), 0.5), 9), len(c), c))


def test_flat_and_short_series_have_one_regime():
    assert regimes.best_cuts(np.ones(60)) == regimes.best_cuts(np.zeros(60)) == ()
    assert regimes.best_cuts(np.arange(23.0)) == regimes.best_cuts(np.ones(1)) == ()


def test_planted_cut_is_found(spark):
    """Made-up sales that fall by half after 40 months in one region and stay level in the other."""
    sales = spark.sql("""SELECT 'Shoes' AS category, region, add_months(DATE'2012-01-01', CAST(m AS INT)) AS month,
        CAST((100 + 40 * (m % 12)) * IF(region = 'North' AND m >= 40, 0.5, 1) * (1 + 0.02 * (m % 5)) AS DECIMAL(38,2)) AS revenue
        FROM range(96) AS t(m), VALUES ('North'), ('South') AS u(region)""")
    got = {(r.region, r.regime): (r.first_month, r.last_month) for r in regimes.regime_cuts(sales).collect()}
    assert got == {("North", 1): (dt.date(2012, 1, 1), dt.date(2015, 4, 1)), ("North", 2): (dt.date(2015, 5, 1), dt.date(2019, 12, 1)),
                   ("South", 1): (dt.date(2012, 1, 1), dt.date(2019, 12, 1))}


def test_every_month_lies_in_one_regime(spark, tiny):
    rows = sorted(regimes.regime_cuts_job(spark, tiny).collect())
    assert rows
    for before, after in zip(rows, rows[1:]):
        if before[:2] == after[:2]:
            assert after.regime == before.regime + 1 and (after.first_month - before.last_month).days in (28, 29, 30, 31)
