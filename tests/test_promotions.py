import datetime as dt

import pytest

from tests.compare import assert_same
from vendora.plans import promotions as pr

CASES = [(pr.missed_promotions_job, pr.MISSED_PROMOTIONS_SQL), (pr.promotion_distance_job, pr.PROMOTION_DISTANCE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, job, sql, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_event_distance_by_hand(spark):
    """Made-up spans that touch, overlap and never end, and a key without any."""
    day = lambda n: dt.date(2020, 1, n)
    days = spark.createDataFrame([(k, day(n)) for k in "ab" for n in (3, 5, 6, 9)], "k string, date date")
    spans = spark.createDataFrame([("a", day(1), day(2)), ("a", day(5), day(5)), ("a", day(5), day(8)), ("a", day(9), None)],
                                  "k string, start_date date, end_date date")
    got = {(r.k, r.date.day): tuple(r)[2:] for r in pr.event_distance(days, spans, "k").collect()}
    assert [got["a", n] for n in (3, 5, 6, 9)] == [(0, 1, 2), (2, 3, 4), (1, 1, 3), (1, 1, None)]
    assert all(got["b", n] == (0, None, None) for n in (3, 5, 6, 9))
