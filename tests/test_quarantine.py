import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from vendora.plans import quarantine as qr
from vendora.sources.tables import load_tables


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, which, request):
    data_dir = request.getfixturevalue(which)
    report = qr.quarantine_exports_job(spark, data_dir)
    assert_same(report, qr.QUARANTINE_EXPORTS_SQL, data_dir)
    assert all(r.stored_rows == r.repeated_rows + r.quarantined_rows + r.clean_rows for r in report.collect())


def test_written_rows_are_the_stored_ones(spark, odd, scratch):
    """Clean and quarantined rows together are the different rows of the table, as stored."""
    tables = load_tables(spark, odd)
    qr.write_quarantine(tables, scratch + "/q", ["payments", "order_items"])
    for name in ("payments", "order_items"):
        bad = qr.quarantined_rows(spark, scratch + "/q", name)
        both = qr.clean_rows(spark, scratch + "/q", name).union(bad.drop("broken_rules"))
        expected = tables[name] if name == "order_items" else tables[name].distinct()
        assert both.schema == expected.schema
        assert both.exceptAll(expected).isEmpty() and expected.exceptAll(both).isEmpty()
        assert bad.where(F.size("broken_rules") == 0).isEmpty()


def test_all_broken_rules_are_named(spark, tiny):
    """Made-up payments: one with three faults, stored twice, and one without any."""
    tables = load_tables(spark, tiny)
    order = tables["shop_orders"].first().order_id
    tables["payments"] = spark.createDataFrame(
        [(-7, "cod", -1, 0)] * 2 + [(order, None, 5, 1)],
        "order_id long, payment_method string, payment_value int, installments long")
    rows = {r.order_id: r for r in qr.with_faults(tables, "payments").collect()}
    assert rows[-7].broken_rules == ["payment_value < 0", "installments <= 0", "order_id not in shop_orders"]
    assert (rows[-7].equal_rows, rows[order].broken_rules) == (2, [])


def test_rows_are_not_sorted_to_find_their_order(spark, tiny):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        qr.with_faults(load_tables(spark, tiny), "order_items").explain()
    assert "ShuffledHashJoin" in plan.getvalue() and "Sort" not in plan.getvalue()


def test_rows_move_once_for_their_copies_and_their_order(spark, tiny):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        qr.with_faults(load_tables(spark, tiny), "payments").explain()
    assert plan.getvalue().count("Exchange hashpartitioning") == 2  # the payments, and the keys of orders
