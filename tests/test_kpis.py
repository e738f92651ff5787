"""The KPI row and the opportunity ranking agree with the standalone
questions they summarise, on the sample tables and on the odd-row copy."""

import math

import pytest

from vendora.plans import commerce as c


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_opportunity_ranking_orders_component_values(spark, which, request):
    d = request.getfixturevalue(which)
    ranked = c.opportunity_ranking_job(spark, d).collect()
    assert sorted(r.rank for r in ranked) == [1, 2, 3]
    values = {r.initiative: r.value for r in ranked}
    assert set(values) == {"cod_cancellations", "fixed_promotions", "streetwear_sizing"}
    assert _close(values["cod_cancellations"], _one(c.revenue_at_risk_job(spark, d)).value)
    assert _close(values["fixed_promotions"], _one(c.promo_profit_drag_job(spark, d)).value)
    assert _close(values["streetwear_sizing"], _one(c.refund_savings_job(spark, d)).value)
    # Brute-force order: value descending, nulls last, ties by initiative name.
    expected = sorted(values, key=lambda n: (values[n] is None, -(values[n] or 0.0), n))
    assert [r.initiative for r in sorted(ranked, key=lambda r: r.rank)] == expected
