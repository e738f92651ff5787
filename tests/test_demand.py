import datetime as dt

import pytest

from tests.compare import assert_same
from vendora.plans import demand


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_sql(spark, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same(demand.demand_forecast_job(spark, data_dir), demand.DEMAND_FORECAST_SQL, data_dir)


def test_each_series_gets_its_best_forecaster(spark):
    """Made-up products: one sells the same each month, one only in December, one sold out long ago."""
    sales = spark.sql("""SELECT p AS product_id, 'North' AS region, 'C' || p AS category, month, u AS units FROM (
        SELECT p, add_months(DATE'2015-01-01', CAST(m AS INT)) AS month,
               CASE p WHEN 1 THEN 5L WHEN 2 THEN IF(m % 12 = 11, 24L, 0L) ELSE IF(m < 9, 3L, 0L) END AS u
        FROM range(96) AS t(m), VALUES (1L), (2L), (3L) AS v(p)) WHERE u > 0""")
    rows = demand.demand_forecast(sales).collect()
    assert len(rows) == 3 * 18 and {r.mse for r in rows} == {0.0} and {r.forecaster for r in rows} == {"last_year"}
    assert {r.month: r.units for r in rows if r.product_id == 2 and r.units} == {dt.date(2023, 12, 1): 24.0}
    assert {r.units for r in rows if r.product_id == 1} == {5.0} and {r.units for r in rows if r.product_id == 3} == {0.0}
