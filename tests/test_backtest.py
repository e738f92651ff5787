import pytest

from tests.compare import assert_same
from vendora.plans import backtest as bt

CASES = [
    (bt.time_series_folds_job, bt.TIME_SERIES_FOLDS_SQL),
    (bt.profile_backtest_metrics_job, bt.PROFILE_BACKTEST_METRICS_SQL),
    (bt.baseline_backtest_metrics_job, bt.BASELINE_BACKTEST_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, job, sql, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_fold_sizes(spark, sf001):
    folds = bt.time_series_folds_job(spark, sf001)
    counts = {(r.fold, r.role): r["count"] for r in folds.groupBy("fold", "role").count().collect()}
    n = folds.select("date").distinct().count()
    assert counts[(0, "valid")] == counts[(1, "valid")] == 548
    assert counts[(0, "train")] == n - 2 * 548 and counts[(1, "train")] == n - 548


def test_short_series_gets_no_fold(spark):
    dates = spark.range(100).selectExpr("date_add(DATE '2020-01-01', CAST(id AS INT)) AS date")
    assert bt.time_series_folds(dates).count() == 0
    assert bt.time_series_folds(dates, test_size=30).where("fold = 0 AND role = 'train'").count() == 40


def _planted_rows(spark):
    """A made-up daily series with 10% yearly growth and a smooth yearly
    season: four training years (2015-2018) and one validation year."""
    import datetime as dt
    import decimal
    import math

    rows = []
    day = dt.date(2015, 1, 1)
    while day <= dt.date(2019, 12, 31):
        doy = day.timetuple().tm_yday
        y = 1000.0 * 1.1 ** (day.year - 2015) * (1 + 0.3 * math.sin(2 * math.pi * doy / 365.0))
        rows.append(("revenue", 0, day, "train" if day.year < 2019 else "valid",
                     decimal.Decimal(f"{y:.2f}")))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "target string, fold int, date date, role string, y decimal(14,2)"), rows


def test_baseline_predictions_match_brute_force(spark):
    import statistics
    from collections import defaultdict

    df, rows = _planted_rows(spark)
    got = {r.date: r.prediction for r in bt.baseline_predictions(df).collect()}
    train = [(d, float(y)) for _, _, d, role, y in rows if role == "train"]
    totals = defaultdict(float)
    by_year = defaultdict(list)
    for d, y in train:
        totals[d.year] += y
        by_year[d.year].append(y)
    years = sorted(totals)
    growth = 1.0
    for a, b in zip(years, years[1:]):
        growth *= totals[b] / totals[a]
    growth **= 1.0 / (len(years) - 1)
    ratios = defaultdict(list)
    for d, y in train:
        ratios[(d.month, d.day)].append(y / statistics.fmean(by_year[d.year]))
    level = totals[2018] / 365.0
    for _, _, d, role, _ in rows:
        if role == "valid":
            expected = level * growth ** (d.year - 2018) * statistics.fmean(ratios[(d.month, d.day)])
            assert abs(got[d] - expected) <= 1e-9 * expected


def test_baseline_recovers_planted_growth_and_season(spark):
    df, _ = _planted_rows(spark)
    m = bt.forecast_metrics(bt.baseline_predictions(df), ["target", "fold"]).collect()[0]
    assert m.rows == 365 and m.r2 > 0.99 and m.mape_pct < 1.0
