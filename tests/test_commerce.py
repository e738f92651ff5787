import pytest

from tests.compare import assert_same
from vendora.plans import commerce as c


def test_promo_usage_has_two_rows_without_promotions(spark):
    cells = spark.sql("SELECT false AS promo_used, 3L AS lines, 9.00BD AS revenue, 3.00BD AS gross_profit, "
                      "0.3D AS discount_rate_sum, 3L AS discount_rates")
    found = {r.promo_used: (r.lines, r.revenue) for r in c.promo_usage_summary(cells).collect()}
    assert found == {False: (3, 9), True: (0, None)}
