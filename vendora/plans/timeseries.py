"""Daily series and the level x growth x seasonal-index baseline forecast.

Series are long: ``(keys..., date, y)``. ``keys`` names the series columns
(``["target"]`` for the finance series with targets revenue and cogs,
``["category"]`` for per-category line revenue), and every window, grouping
and join carries them, so any number of series runs in one plan.

Scale notes. Windows are partitioned by the series keys (and the year, for
yearly means), so one task holds at most one series; a daily series is
bounded by its number of days. Growth factors and indices are aggregates
joined back by key; the horizon is generated with ``sequence`` and crossed
with the (bounded) set of series keys.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendora.functions.columns import as_double, safe_ratio
from vendora.functions.dates import weekday
from vendora.operators.relational import horizon
from vendora.plans.commerce import status_lines
from vendora.plans.marts import daily_series
from vendora.plans.sqlparts import DAILY, LINE_FACT, ORDER_ONCE, with_ctes
from vendora.session import checkpoint_dir, cut_lineage
from vendora.sources.tables import load_tables
from vendora.sources.writers import check_horizon_alignment, write_forecast_csv, write_partitioned_csv

TARGETS = ("revenue", "cogs")
HORIZON = ("2023-01-01", "2024-07-01")
BASE_YEAR = 2022
GROWTH_YEARS = (2013, 2022)


def long_series(daily: DataFrame, targets=TARGETS) -> DataFrame:
    """The daily series in long form: (target, date, y)."""
    packed = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("y")) for t in targets])
    return daily.select("date", F.inline(packed)).select("target", "date", "y")


def finance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_series(daily_series(load_tables(spark, data_dir)["daily_revenue"]))


def moving_average(series: DataFrame, keys=("target",), n: int = 30) -> DataFrame:
    """Trailing n-row mean of y; null until n rows exist or when any of them
    is null."""
    # y breaks ties between rows of one date so the frame is deterministic.
    w = Window.partitionBy(*keys).orderBy("date", F.col("y").asc_nulls_first()).rowsBetween(1 - n, 0)
    y = as_double("y")
    return series.select(*keys, "date", "y",
                         F.when(F.count(y).over(w) == n, F.avg(y).over(w)).alias("ma"))


def annual_totals(series: DataFrame, keys=("target",)) -> DataFrame:
    """Rows and sum of y per series and calendar year."""
    return (series.groupBy(*keys, F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("days"), F.sum("y").cast("decimal(38,2)").alias("total")))


def yoy_growth(series: DataFrame, keys=("target",), first_year: int = GROWTH_YEARS[0],
               last_year: int = GROWTH_YEARS[1]) -> DataFrame:
    """Geometric mean of year-over-year growth factors over the years present
    in ``first_year``..``last_year``."""
    totals = annual_totals(series, keys).where(F.col("year").between(first_year, last_year))
    w = Window.partitionBy(*keys).orderBy("year")
    factor = safe_ratio("total", F.lag("total").over(w))
    return (totals.select(*keys, factor.alias("factor"))
            .groupBy(*keys)
            .agg(F.count("factor").cast("int").alias("changes"), F.product("factor").alias("p"))
            .select(*keys, "changes",
                    F.when(F.col("changes") > 0,
                           F.pow("p", F.lit(1.0) / F.col("changes"))).alias("growth")))


def year_ratio(series: DataFrame, keys=("target",)) -> DataFrame:
    """Each row's y over the mean y of its series and calendar year."""
    w = Window.partitionBy(*keys, F.year("date"))
    return series.withColumn("ratio", safe_ratio("y", F.avg(as_double("y")).over(w)))


def normalized_seasonality(series: DataFrame, keys=("target",)) -> DataFrame:
    """Mean year-relative ratio by month (1-12) and weekday (0 = Monday)."""
    r = year_ratio(series, keys)
    by_month = (r.groupBy(*keys, F.lit("month").alias("dimension"), F.month("date").alias("period"))
                .agg(F.avg("ratio").alias("index")))
    by_weekday = (r.groupBy(*keys, F.lit("weekday").alias("dimension"), weekday("date").alias("period"))
                  .agg(F.avg("ratio").alias("index")))
    return by_month.unionByName(by_weekday)


def seasonal_index(series: DataFrame, keys=("target",)) -> DataFrame:
    """Mean year-relative ratio per calendar day (month, day)."""
    return (year_ratio(series, keys)
            .groupBy(*keys, F.month("date").alias("month"), F.dayofmonth("date").alias("day"))
            .agg(F.count("ratio").alias("years"), F.avg("ratio").alias("index")))


def _baseline_parts(series: DataFrame, keys, base_year: int, first_year: int, last_year: int):
    level = (series.where(F.year("date") == base_year).groupBy(*keys)
             .agg((as_double(F.sum("y")) / F.lit(365.0)).alias("level")))
    growth = yoy_growth(series, keys, first_year, last_year).select(*keys, "growth")
    index = seasonal_index(series, keys).select(*keys, "month", "day", "index")
    return level, growth, index


def _baseline_value(base_year: int) -> Column:
    return (F.col("level") * F.pow("growth", (F.year("date") - F.lit(base_year)).cast("double"))
            * F.coalesce("index", F.lit(1.0)))


def baseline_forecast_long(series: DataFrame, keys=("target",), start: str = HORIZON[0],
                           end: str = HORIZON[1], base_year: int = BASE_YEAR,
                           first_year: int = GROWTH_YEARS[0], last_year: int = GROWTH_YEARS[1]) -> DataFrame:
    """Forecast per series and horizon day: (base-year total / 365) x
    growth ^ (year - base year) x (month, day) index (1.0 when missing),
    rounded half-even to 2 decimals."""
    level, growth, index = _baseline_parts(series, keys, base_year, first_year, last_year)
    days = horizon(series.sparkSession, start, end)
    series_keys = series.select(*keys).distinct()
    return (series_keys.crossJoin(F.broadcast(days))
            .withColumns({"month": F.month("date"), "day": F.dayofmonth("date")})
            .join(level, list(keys), "left")
            .join(growth, list(keys), "left")
            .join(index, [*keys, "month", "day"], "left")
            .select(*keys, "position", "date", F.bround(_baseline_value(base_year), 2).alias("forecast")))


def baseline_forecast(series: DataFrame, **kwargs) -> DataFrame:
    """Finance forecast, one row per horizon day with revenue and cogs."""
    long = baseline_forecast_long(series, ("target",), **kwargs)
    return (long.groupBy("position", "date")
            .agg(*[F.max(F.when(F.col("target") == t, F.col("forecast"))).alias(t) for t in TARGETS]))


def baseline_fit_error(series: DataFrame, keys=("target",), years=(2021, 2022), base_year: int = BASE_YEAR,
                       first_year: int = GROWTH_YEARS[0], last_year: int = GROWTH_YEARS[1]) -> DataFrame:
    """In-sample MAPE of the unrounded baseline formula on past years."""
    level, growth, index = _baseline_parts(series, keys, base_year, first_year, last_year)
    hist = (series.where(F.year("date").isin(*years))
            .withColumns({"month": F.month("date"), "day": F.dayofmonth("date")})
            .join(level, list(keys), "left").join(growth, list(keys), "left")
            .join(index, [*keys, "month", "day"], "left")
            .withColumn("p", _baseline_value(base_year)))
    y = as_double("y")
    scored = y.isNotNull() & (y != 0)
    return (hist.groupBy(*keys)
            .agg(F.count_if(scored).alias("days"), F.count_if(y == 0).alias("skipped_zero"),
                 (F.lit(100.0) * F.avg(F.when(scored, F.abs(y - F.col("p")) / y))).alias("mape_pct")))


def category_series(lines: DataFrame) -> DataFrame:
    """Daily line revenue per product category over orders not cancelled
    (a null status is not cancelled); days without lines are absent."""
    kept = lines.where(F.col("category").isNotNull() & F.col("order_date").isNotNull()
                       & ~F.coalesce(F.col("order_status") == "cancelled", F.lit(False)))
    return (kept.groupBy("category", F.col("order_date").alias("date"))
            .agg(F.sum("revenue").alias("y")))


def category_baseline_forecast(lines: DataFrame, **kwargs) -> DataFrame:
    """Per-category horizon forecast of daily line revenue.

    Level, growth and index all start from the daily series, which is stored
    first so that the order lines are read once.
    """
    return (baseline_forecast_long(cut_lineage(category_series(lines)), ("category",), **kwargs)
            .select("category", "date", "forecast"))


def forecast_sanity(forecast: DataFrame) -> DataFrame:
    """Summary statistics per target and days where cost reaches revenue."""
    ge = forecast.agg(F.count_if(F.col("cogs") >= F.col("revenue")).alias("cogs_ge_revenue"))
    long = long_series(forecast)
    stats = long.groupBy("target").agg(
        F.count("y").alias("count"), F.avg("y").alias("mean"), F.stddev_samp("y").alias("std"),
        F.min("y").alias("min"), F.percentile("y", 0.25).alias("p25"), F.percentile("y", 0.5).alias("p50"),
        F.percentile("y", 0.75).alias("p75"), F.max("y").alias("max"))
    return stats.crossJoin(ge)


# --- jobs -----------------------------------------------------------------

def moving_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return moving_average(finance_series(spark, data_dir))


def annual_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_totals(finance_series(spark, data_dir))


def yoy_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return yoy_growth(finance_series(spark, data_dir))


def normalized_seasonality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_seasonality(finance_series(spark, data_dir))


def seasonal_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_index(finance_series(spark, data_dir))


def baseline_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline_forecast(finance_series(spark, data_dir))


def baseline_fit_error_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline_fit_error(finance_series(spark, data_dir))


def category_baseline_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_baseline_forecast(status_lines(load_tables(spark, data_dir)))


def forecast_sanity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_sanity(baseline_forecast(finance_series(spark, data_dir)))


def write_baseline_forecast(spark: SparkSession, data_dir: str, out_path: str) -> int:
    """Write the finance baseline as CSV ``Date,Revenue,COGS`` in horizon
    order and return the number of misaligned positions (0 when the written
    dates equal the horizon position by position)."""
    forecast = baseline_forecast_job(spark, data_dir)
    write_forecast_csv(forecast, out_path)
    return check_horizon_alignment(spark, out_path, horizon(spark, *HORIZON))


def template_alignment(forecast: DataFrame, template: DataFrame) -> DataFrame:
    """One row: rows on each side and the positions whose dates are not the same day.

    A position missing on one side, or a null date, counts as a mismatch.
    """
    asked = template.select("position", F.col("date").alias("asked"), F.lit(1).alias("in_template"))
    both = forecast.select("position", "date", F.lit(1).alias("in_forecast")).join(asked, "position", "full")
    same = F.coalesce(F.col("date") == F.col("asked"), F.lit(False))
    return both.agg(F.count("in_template").alias("template_rows"), F.count("in_forecast").alias("forecast_rows"),
                    F.count_if(~same).alias("mismatches")).withColumn("written", F.col("mismatches") == 0)


def write_aligned_forecast(forecast: DataFrame, template: DataFrame, out_path: str) -> DataFrame:
    """Write the forecast CSV only if its dates agree with the template; return the comparison."""
    report = template_alignment(forecast, template)
    found = report.first()
    if found.written:
        write_forecast_csv(forecast, out_path)
    return forecast.sparkSession.createDataFrame([found], report.schema)


def template_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand in the finance baseline in the template's order, or report why not."""
    template = spark.read.schema("position bigint, date date").parquet(f"{data_dir}/forecast_template.parquet")
    return write_aligned_forecast(baseline_forecast_job(spark, data_dir), template,
                                  f"{checkpoint_dir(spark)}/forecast-{uuid.uuid4().hex}")


def write_category_forecast(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write per-category forecasts partitioned by category."""
    write_partitioned_csv(category_baseline_forecast_job(spark, data_dir), out_path, ["category"])


# --- the same questions as DuckDB SQL, for tests --------------------------

LONG = """series AS (
  SELECT 'revenue' AS target, date, revenue AS y FROM daily
  UNION ALL SELECT 'cogs', date, cogs FROM daily)"""

MOVING_AVERAGE_SQL = with_ctes(DAILY, LONG, body="""
SELECT target, date, y,
       CASE WHEN count(y) OVER w = 30 THEN avg(CAST(y AS DOUBLE)) OVER w END AS ma
FROM series
WINDOW w AS (PARTITION BY target ORDER BY date, y NULLS FIRST ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)""")

ANNUAL_TOTALS_SQL = with_ctes(DAILY, LONG, body="""
SELECT target, CAST(year(date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS days,
       CAST(sum(y) AS DECIMAL(38,2)) AS total
FROM series GROUP BY target, year(date)""")

_GROWTH = """growth AS (
  SELECT target, CAST(count(f) AS INTEGER) AS changes,
         CASE WHEN count(f) > 0 THEN pow(product(f), 1.0 / count(f)) END AS growth
  FROM (SELECT target, CAST(total AS DOUBLE) / NULLIF(CAST(lag(total) OVER (PARTITION BY target ORDER BY yr)
                                                          AS DOUBLE), 0) AS f
        FROM (SELECT target, year(date) AS yr, sum(y) AS total FROM series
              WHERE year(date) BETWEEN 2013 AND 2022 GROUP BY target, year(date)))
  GROUP BY target)"""

YOY_GROWTH_SQL = with_ctes(DAILY, LONG, _GROWTH, body="SELECT * FROM growth")

_RATIO = """ratio AS (
  SELECT target, date, y,
         CAST(y AS DOUBLE) / NULLIF(avg(CAST(y AS DOUBLE)) OVER (PARTITION BY target, year(date)), 0) AS r
  FROM series)"""

NORMALIZED_SEASONALITY_SQL = with_ctes(DAILY, LONG, _RATIO, body="""
SELECT target, 'month' AS dimension, CAST(month(date) AS INTEGER) AS period, avg(r) AS index
FROM ratio GROUP BY target, month(date)
UNION ALL
SELECT target, 'weekday', CAST(isodow(date) - 1 AS INTEGER), avg(r) FROM ratio GROUP BY target, isodow(date)""")

_INDEX = """sindex AS (
  SELECT target, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
         CAST(count(r) AS BIGINT) AS years, avg(r) AS index
  FROM ratio GROUP BY target, month(date), day(date))"""

SEASONAL_INDEX_SQL = with_ctes(DAILY, LONG, _RATIO, _INDEX, body="SELECT * FROM sindex")

_BASELINE = """parts AS (
  SELECT g.target, g.growth, l.level FROM growth g
  LEFT JOIN (SELECT target, CAST(sum(y) AS DOUBLE) / 365.0 AS level FROM series
             WHERE year(date) = 2022 GROUP BY target) l ON g.target = l.target),
hz AS (
  SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS position, CAST(d AS DATE) AS date
  FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-07-01', INTERVAL 1 DAY)) AS d)),
fc AS (
  SELECT p.target, h.position, h.date,
         round_even(p.level * pow(p.growth, year(h.date) - 2022) * COALESCE(s.index, 1.0), 2) AS forecast
  FROM parts p CROSS JOIN hz h
  LEFT JOIN sindex s ON s.target = p.target AND s.month = month(h.date) AND s.day = day(h.date))"""

_BASELINE_WIDE = """SELECT position, date, max(forecast) FILTER (WHERE target = 'revenue') AS revenue,
       max(forecast) FILTER (WHERE target = 'cogs') AS cogs
FROM fc GROUP BY position, date"""

BASELINE_FORECAST_SQL = with_ctes(DAILY, LONG, _GROWTH, _RATIO, _INDEX, _BASELINE, body=_BASELINE_WIDE)

FORECAST_SANITY_SQL = with_ctes(DAILY, LONG, _GROWTH, _RATIO, _INDEX, _BASELINE, f"wide AS ({_BASELINE_WIDE})",
                                body="""
, ge AS (SELECT CAST(count(*) FILTER (WHERE cogs >= revenue) AS BIGINT) AS cogs_ge_revenue FROM wide),
lng AS (SELECT 'revenue' AS target, revenue AS y FROM wide UNION ALL SELECT 'cogs', cogs FROM wide)
SELECT target, CAST(count(y) AS BIGINT) AS count, avg(y) AS mean, stddev_samp(y) AS std, min(y) AS min,
       quantile_cont(y, 0.25) AS p25, quantile_cont(y, 0.5) AS p50, quantile_cont(y, 0.75) AS p75,
       max(y) AS max, max(ge.cogs_ge_revenue) AS cogs_ge_revenue
FROM lng CROSS JOIN ge GROUP BY target""")

BASELINE_FIT_ERROR_SQL = with_ctes(DAILY, LONG, _GROWTH, _RATIO, _INDEX, body="""
, parts AS (
  SELECT g.target, g.growth, l.level FROM growth g
  LEFT JOIN (SELECT target, CAST(sum(y) AS DOUBLE) / 365.0 AS level FROM series
             WHERE year(date) = 2022 GROUP BY target) l ON g.target = l.target),
h AS (
  SELECT s.target, CAST(s.y AS DOUBLE) AS y,
         p.level * pow(p.growth, year(s.date) - 2022) * COALESCE(i.index, 1.0) AS p
  FROM series s LEFT JOIN parts p ON s.target = p.target
  LEFT JOIN sindex i ON i.target = s.target AND i.month = month(s.date) AND i.day = day(s.date)
  WHERE year(s.date) IN (2021, 2022))
SELECT target, CAST(count(*) FILTER (WHERE y IS NOT NULL AND y <> 0) AS BIGINT) AS days,
       CAST(count(*) FILTER (WHERE y = 0) AS BIGINT) AS skipped_zero,
       100.0 * avg(abs(y - p) / y) FILTER (WHERE y IS NOT NULL AND y <> 0) AS mape_pct
FROM h GROUP BY target""")

CATEGORY_BASELINE_FORECAST_SQL = with_ctes(ORDER_ONCE, LINE_FACT, body="""
, series AS (
  SELECT category AS target, order_date AS date, sum(revenue) AS y FROM line_fact
  WHERE category IS NOT NULL AND order_date IS NOT NULL AND order_status IS DISTINCT FROM 'cancelled'
  GROUP BY category, order_date),
""" + ",\n".join([_GROWTH, _RATIO, _INDEX, _BASELINE]) + """
SELECT target AS category, date, forecast FROM fc""")

TEMPLATE_ALIGNMENT_SQL = """
WITH f AS (SELECT row_number() OVER (ORDER BY d) AS position, CAST(d AS DATE) AS date
           FROM generate_series(DATE '2023-01-01', DATE '2024-07-01', INTERVAL 1 DAY) g(d)),
m AS (SELECT count(*) AS n FROM f FULL JOIN forecast_template t ON f.position = t.position
      WHERE NOT COALESCE(f.date = t.date, false))
SELECT (SELECT count(*) FROM forecast_template) AS template_rows, (SELECT count(*) FROM f) AS forecast_rows,
       n AS mismatches, n = 0 AS written
FROM m"""
