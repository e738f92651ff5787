"""Round trips of the written outputs: forecast CSV, KPI JSON and the audit
table read back equal what the jobs return."""

import datetime as dt
import glob
import json
import os

from vendora.plans import kpis, marts, quality, timeseries


def test_forecast_csv_keeps_horizon_order(spark, tiny, scratch):
    path = os.path.join(scratch, "forecast")
    assert timeseries.write_baseline_forecast(spark, tiny, path) == 0
    files = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "Date,Revenue,COGS"
    dates = [line.split(",")[0] for line in lines[1:]]
    start = dt.date(2023, 1, 1)
    assert dates == [(start + dt.timedelta(days=i)).isoformat() for i in range(548)]
    expected = {r.date.isoformat(): (r.revenue, r.cogs)
                for r in timeseries.baseline_forecast_job(spark, tiny).collect()}
    for line in lines[1:]:
        day, revenue, cogs = line.split(",")
        want = expected[day]
        assert (float(revenue) if revenue else None) == (None if want[0] is None else float(want[0]))
        assert (float(cogs) if cogs else None) == (None if want[1] is None else float(want[1]))


def test_kpi_json_is_one_object_with_every_metric(spark, tiny, scratch):
    path = os.path.join(scratch, "kpis")
    row = kpis.write_kpi_summary(spark, tiny, path).collect()[0].asDict()
    files = glob.glob(os.path.join(path, "part-*.json"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        lines = [line for line in fh.read().splitlines() if line.strip()]
    assert len(lines) == 1
    written = json.loads(lines[0])
    assert list(written) == list(kpis.KPI_COLUMNS)
    for name, value in row.items():
        assert written[name] == value, name


def test_quality_audit_table_round_trip(spark, tiny, scratch):
    path = os.path.join(scratch, "audit")
    back = quality.write_quality_audit(spark, tiny, path)
    expected = quality.quality_audit_job(spark, tiny)
    assert back.columns == expected.columns
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, expected.collect()))


def test_marts_round_trip(spark, tiny, scratch):
    marts.write_marts(spark, tiny, scratch)
    for name in ("line_facts", "order_facts", "daily_funnel"):
        expected = getattr(marts, f"{name}_job")(spark, tiny)
        back = spark.read.parquet(os.path.join(scratch, name))
        assert back.columns == expected.columns
        assert back.exceptAll(expected).count() == 0 and back.count() == expected.count()


def test_misaligned_forecast_is_not_written(spark, scratch):
    days = spark.sql("SELECT 1L AS position, DATE '2023-01-01' AS date UNION ALL SELECT 2L, DATE '2023-01-02'")
    forecast = days.selectExpr("position", "date", "1.5 AS revenue", "1.0 AS cogs")
    swapped = days.selectExpr("3 - position AS position", "date")
    refused, kept = os.path.join(scratch, "refused"), os.path.join(scratch, "kept")
    assert tuple(timeseries.write_aligned_forecast(forecast, swapped, refused).first()) == (2, 2, 2, False)
    assert not os.path.exists(refused)
    assert tuple(timeseries.write_aligned_forecast(forecast, days, kept).first()) == (2, 2, 0, True)
    assert glob.glob(os.path.join(kept, "part-*.csv"))
