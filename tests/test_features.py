import pytest

from tests.compare import assert_same
from vendora.plans import features as fe
from vendora.plans.timeseries import long_series

CASES = [
    (fe.calendar_features_job, fe.CALENDAR_FEATURES_SQL),
    (fe.tet_features_job, fe.TET_FEATURES_SQL),
    (fe.shopping_event_flags_job, fe.SHOPPING_EVENT_FLAGS_SQL),
    (fe.seasonal_profiles_job, fe.SEASONAL_PROFILES_SQL),
    (fe.leave_year_out_profile_job, fe.LEAVE_YEAR_OUT_PROFILE_SQL),
    (fe.leakage_probe_job, fe.LEAKAGE_PROBE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, job, sql, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_feature_matrix_has_37_features(spark, sf001):
    df = fe.feature_matrix_job(spark, sf001)
    assert len(df.columns) == 38 and df.columns[0] == "date"
    row = df.where("date = DATE '2021-02-12'").first()
    assert row.days_from_tet == 0 and row.is_tet_week == 1
    assert df.where(" OR ".join(f"{c} IS NULL" for c in fe.PROFILE_COLUMNS)).count() == 0
    days = spark.read.parquet(f"{sf001}/daily_revenue.parquet").select("date").distinct()
    assert df.count() == days.count() == df.select("date").distinct().count()


def test_tet_distance_far_from_anchors_is_null(spark):
    df = spark.createDataFrame([("2030-06-01",), ("2024-02-09",), ("2012-06-01",)], "d string") \
        .selectExpr("to_date(d) AS date")
    out = {r.date.isoformat(): r for r in fe.tet_features(df).collect()}
    assert out["2030-06-01"].days_from_tet is None and out["2030-06-01"].is_tet_week == 0
    assert out["2024-02-09"].days_from_tet == -1 and out["2024-02-09"].is_pre_tet == 1


def test_daily_profile_does_not_see_its_own_target(spark, tmp_path):
    """Changing one day's revenue leaves that day's (month, day) profile as it is."""
    def features(factor):
        base = spark.range(4 * 365).selectExpr(
            "date_add(DATE '2018-06-01', CAST(id AS int)) AS date", "CAST(1000 + id % 97 AS decimal(14,2)) AS revenue")
        changed = base.selectExpr("date", f"CAST(IF(date = DATE '2020-03-05', revenue * {factor}, revenue) AS decimal(14,2)) "
                                  "AS revenue", "CAST(revenue / 2 AS decimal(14,2)) AS cogs")
        folder = str(tmp_path / f"x{factor}")
        changed.write.parquet(f"{folder}/daily_revenue.parquet")
        train = fe.training_rows(long_series(spark.read.parquet(f"{folder}/daily_revenue.parquet")))
        days = train.select("date").distinct()
        return {r.date.isoformat(): (r.md_revenue, r.md_cogs) for r in fe.feature_matrix(days, train, oof=True).collect()}
    one, nine = features(1), features(9)
    assert one["2020-03-05"] == nine["2020-03-05"]
    assert one["2021-03-05"] != nine["2021-03-05"]
