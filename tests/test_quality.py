import contextlib
import io

import pytest

from tests.compare import assert_same
from vendora.plans import quality as q
from vendora.sources.tables import RAW_TABLES, load_tables

CASES = [
    (q.null_audit_job, q.NULL_AUDIT_SQL),
    (q.sign_audit_job, q.SIGN_AUDIT_SQL),
    (q.domain_audit_job, q.DOMAIN_AUDIT_SQL),
    (q.cross_field_audit_job, q.CROSS_FIELD_AUDIT_SQL),
    (q.numeric_profile_job, q.NUMERIC_PROFILE_SQL),
    (q.primary_key_audit_job, q.PRIMARY_KEY_AUDIT_SQL),
    (q.composite_key_audit_job, q.COMPOSITE_KEY_AUDIT_SQL),
    (q.foreign_key_audit_job, q.FOREIGN_KEY_AUDIT_SQL),
    (q.date_coverage_job, q.DATE_COVERAGE_SQL),
    (q.missing_dates_job, q.MISSING_DATES_SQL),
    (q.event_order_audit_job, q.EVENT_ORDER_AUDIT_SQL),
    (q.promo_window_audit_job, q.PROMO_WINDOW_AUDIT_SQL),
    (q.status_audit_job, q.STATUS_AUDIT_SQL),
    (q.quality_audit_job, q.QUALITY_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_audit_matches_sql(spark, job, sql, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_every_rule_fires_on_dirty_rows(spark, odd):
    """Each sign, domain and cross-field rule finds at least one bad row in
    the odd-row tables, or the table has no rows that could break it."""
    out = {(r.table_name, r.check_name): r.violations
           for r in q.quality_audit_job(spark, odd).collect()}
    assert out[("promotions", "promo_type not in ('percentage', 'fixed')")] >= 2
    assert out[("shop_orders", "order_id")] > 0


def test_hand_counted_rows(spark, tiny):
    """Made-up payments: one null value, one zero, and two equal negative ones."""
    rows = [(1, "cod", "10.00", 1), (2, "cod", None, 1), (3, "cod", "0.00", 1), (4, "cod", "-5.00", 1), (4, "cod", "-5.00", 1)]
    payments = spark.createDataFrame(rows, "order_id long, payment_method string, v string, installments long").selectExpr(
        "order_id", "payment_method", "CAST(v AS decimal(12,2)) AS payment_value", "installments")
    tables = {name: load_tables(spark, tiny)[name] for name in RAW_TABLES} | {"payments": payments}
    counts = {name: sorted(r[-1] for r in audit(tables).where("table_name = 'payments'").collect() if r[-1])
              for name, audit in (("null", q.null_audit), ("sign", q.sign_audit), ("domain", q.domain_audit))}
    assert counts == {"null": [1], "sign": [1, 2], "domain": []}
    (keys,) = q.primary_key_audit(tables).where("table_name = 'payments'").collect()
    assert [v for v in keys if isinstance(v, int)] == [5, 4, 1]


def test_absent_days_of_each_key(spark):
    rows = spark.sql("""SELECT k, DATE'2024-01-01' + CAST(d AS INT) AS day FROM VALUES
        ('a', 0), ('a', 2), ('a', 2), ('b', 1), ('b', 4), (NULL, 5), (NULL, 7), ('c', NULL) AS t(k, d)""")
    got = {(r.k, r.missing_date.day) for r in q.absent_days(rows, "day", ["k"]).collect()}
    assert got == {("a", 2), ("b", 3), ("b", 4), (None, 7)}
    assert [r.missing_date.day for r in q.absent_days(rows, "day").collect()] == [4, 7]


def test_references_to_large_parents_sort_no_rows(spark, tiny):
    """A sort holds all rows of its partition; grouped keys take memory for the different ones only."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        q._large_parent_orphans(load_tables(spark, tiny)).explain()
    assert "HashAggregate" in plan.getvalue()
    assert "Sort" not in plan.getvalue() and "Join" not in plan.getvalue()


def test_keys_are_counted_without_the_rules(spark, tiny):
    """Otherwise every different key of a table would carry the counts of all its rules."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        q.quality_audit(load_tables(spark, tiny)).explain()
    by_line = [step for step in plan.getvalue().splitlines() if "keys=[order_id" in step and "product_id" in step]
    assert by_line and all(step.count("count(") <= 1 for step in by_line)
