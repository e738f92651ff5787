import os

import pytest

from tests.compare import assert_same
from vendora.plans import timeseries as ts

CASES = [
    (ts.template_alignment_job, ts.TEMPLATE_ALIGNMENT_SQL),
    (ts.moving_average_job, ts.MOVING_AVERAGE_SQL),
    (ts.annual_totals_job, ts.ANNUAL_TOTALS_SQL),
    (ts.yoy_growth_job, ts.YOY_GROWTH_SQL),
    (ts.normalized_seasonality_job, ts.NORMALIZED_SEASONALITY_SQL),
    (ts.seasonal_index_job, ts.SEASONAL_INDEX_SQL),
    (ts.baseline_forecast_job, ts.BASELINE_FORECAST_SQL),
    (ts.baseline_fit_error_job, ts.BASELINE_FIT_ERROR_SQL),
    (ts.category_baseline_forecast_job, ts.CATEGORY_BASELINE_FORECAST_SQL),
    (ts.forecast_sanity_job, ts.FORECAST_SANITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, job, sql, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_written_forecast_is_aligned(spark, sf001, scratch):
    out = os.path.join(scratch, "forecast")
    assert ts.write_baseline_forecast(spark, sf001, out) == 0
    lines = open([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".csv")][0]).read().splitlines()
    assert lines[0] == "Date,Revenue,COGS"
    assert lines[1].startswith("2023-01-01,") and lines[-1].startswith("2024-07-01,")
    assert len(lines) == 549


def test_keyed_run_equals_separate_runs(spark):
    """A two-series run gives the same forecast as each series alone."""
    rows = [("a", f"2021-{m:02d}-{d:02d}", float(m * 10 + d)) for m in range(1, 13) for d in (1, 15)]
    rows += [("b", f"2022-{m:02d}-{d:02d}", float(100 + m)) for m in range(1, 13) for d in (1, 15)]
    rows += [("a", f"2022-{m:02d}-{d:02d}", float(m * 11 + d)) for m in range(1, 13) for d in (1, 15)]
    df = spark.createDataFrame(rows, "target string, d string, y double").selectExpr(
        "target", "to_date(d) AS date", "y")
    both = {(r.target, r.date): r.forecast
            for r in ts.baseline_forecast_long(df, first_year=2021).collect()}
    alone = {(r.target, r.date): r.forecast
             for t in ("a", "b")
             for r in ts.baseline_forecast_long(df.where(f"target = '{t}'"), first_year=2021).collect()}
    assert both == alone
