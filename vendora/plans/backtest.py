"""Time-ordered backtests: expanding folds by row position, error metrics
per fold, and two simple forecasters as points of comparison: the seasonal
(month, day) profile and the level x growth x seasonal-index baseline, each
fitted on the fold's training rows only.

Folds are columns, not loops: every training and validation row carries its
fold and role, and fits, predictions and metrics group by
``(keys, target, fold)``, so all folds and series run in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendora.functions.columns import as_double, safe_ratio
from vendora.operators.metrics import forecast_metrics, with_mean_fold
from vendora.plans.features import TRAIN_START, training_rows
from vendora.plans.marts import daily_series
from vendora.plans.timeseries import annual_totals, long_series, seasonal_index
from vendora.sources.tables import load_tables

N_SPLITS = 2
TEST_SIZE = 548


def time_series_folds(dates: DataFrame, keys=(), n_splits: int = N_SPLITS, test_size: int = TEST_SIZE) -> DataFrame:
    """Expanding folds over the distinct dates of each series, by position.

    Fold i trains on positions 1..T with T = N - (n_splits - i) * test_size
    and validates on T+1..T+test_size; folds with T < 1 are omitted. The
    window per series holds one row per day, so it is bounded by the series
    length.
    """
    keys = list(keys)
    spark = dates.sparkSession
    days = dates.select(*keys, "date").distinct()
    ordered = Window.partitionBy(*keys).orderBy("date")
    positioned = days.withColumns({"position": F.row_number().over(ordered).cast("int"),
                                   "n": F.count(F.lit(1)).over(Window.partitionBy(*keys))})
    folds = spark.range(n_splits).select(F.col("id").cast("int").alias("fold"))
    t = F.col("n") - (F.lit(n_splits) - F.col("fold")) * F.lit(test_size)
    role = (F.when(F.col("position") <= t, "train")
            .when(F.col("position") <= t + test_size, "valid"))
    return (positioned.crossJoin(F.broadcast(folds))
            .where(t >= 1)
            .select(*keys, "fold", "date", "position", role.alias("role"))
            .where(F.col("role").isNotNull()))


def fold_rows(series: DataFrame, folds: DataFrame, keys=()) -> DataFrame:
    """Series rows tagged with every (fold, role) their date belongs to."""
    return series.join(folds, [*keys, "date"])


def profile_predictions(rows: DataFrame, keys=()) -> DataFrame:
    """Predict each validation day by the mean y of the fold's training rows
    with the same (month, day), or the fold's training mean when none."""
    keys = list(keys)
    train = rows.where(F.col("role") == "train")
    md = (train.groupBy(*keys, "target", "fold", F.month("date").alias("month"), F.dayofmonth("date").alias("day"))
          .agg(F.avg(as_double("y")).alias("md_mean")))
    overall = train.groupBy(*keys, "target", "fold").agg(F.avg(as_double("y")).alias("train_mean"))
    valid = rows.where(F.col("role") == "valid").withColumns(
        {"month": F.month("date"), "day": F.dayofmonth("date")})
    return (valid.join(md, [*keys, "target", "fold", "month", "day"], "left")
            .join(overall, [*keys, "target", "fold"], "left")
            .select(*keys, "target", "fold", "date", as_double("y").alias("y"),
                    F.coalesce("md_mean", "train_mean").alias("prediction")))


def baseline_predictions(rows: DataFrame, keys=()) -> DataFrame:
    """Predict each validation day with the level x growth x seasonal-index
    baseline fitted on the fold's training rows only, so its error is an
    out-of-sample score (the in-sample fit error flatters it).

    Per series and fold: the base year is the last calendar year whose
    December lies inside the training rows and the level is its total / 365;
    growth is the geometric mean of year-over-year total factors over the
    training years from the first one whose January is covered up to the
    base year (1.0 with fewer than two), so a few missing days do not drop a
    year but a year entered mid-way does not count; the
    (month, day) index is the mean year-relative ratio of the training rows
    (1.0 for a day without one). prediction = level x growth ^ (year - base
    year) x index. Every step is an aggregate per (series, fold), or a
    window over at most one row per year, joined back by key.
    """
    keys = list(keys)
    k = [*keys, "target", "fold"]
    train = rows.where(F.col("role") == "train").select(*k, "date", "y")
    first, last = F.min("date"), F.max("date")
    span = train.groupBy(*k).agg(
        (F.year(last) - F.when(F.month(last) == 12, 0).otherwise(1)).alias("base_year"),
        (F.year(first) + F.when(F.month(first) == 1, 0).otherwise(1)).alias("first_full_year"))
    totals = (annual_totals(train, k).join(span, k)
              .where(F.col("year").between(F.col("first_full_year"), F.col("base_year"))))
    level = (totals.where(F.col("year") == F.col("base_year"))
             .select(*k, "base_year", (as_double("total") / F.lit(365.0)).alias("level")))
    by_year = Window.partitionBy(*k).orderBy("year")
    growth = (totals.select(*k, safe_ratio("total", F.lag("total").over(by_year)).alias("factor"))
              .groupBy(*k).agg(F.count("factor").alias("changes"), F.product("factor").alias("p"))
              .select(*k, F.when(F.col("changes") > 0,
                                 F.pow("p", F.lit(1.0) / F.col("changes"))).alias("growth")))
    index = seasonal_index(train, k).select(*k, "month", "day", "index")
    valid = rows.where(F.col("role") == "valid").withColumns(
        {"month": F.month("date"), "day": F.dayofmonth("date")})
    prediction = (F.col("level")
                  * F.pow(F.coalesce("growth", F.lit(1.0)), (F.year("date") - F.col("base_year")).cast("double"))
                  * F.coalesce("index", F.lit(1.0)))
    return (valid.join(level, k, "left").join(growth, k, "left")
            .join(index, [*k, "month", "day"], "left")
            .select(*keys, "target", "fold", "date", as_double("y").alias("y"), prediction.alias("prediction")))


def finance_fold_rows(spark: SparkSession, data_dir: str, n_splits: int = N_SPLITS,
                      test_size: int = TEST_SIZE) -> DataFrame:
    series = training_rows(long_series(daily_series(load_tables(spark, data_dir)["daily_revenue"])), TRAIN_START)
    folds = time_series_folds(series.select("date"), n_splits=n_splits, test_size=test_size)
    return fold_rows(series, folds)


def time_series_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = daily_series(load_tables(spark, data_dir)["daily_revenue"])
    return time_series_folds(daily.where(F.col("date") >= F.to_date(F.lit(TRAIN_START))).select("date"))


def profile_backtest_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = profile_predictions(finance_fold_rows(spark, data_dir))
    return with_mean_fold(forecast_metrics(preds, ["target", "fold"]), ["target"])


def baseline_backtest_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-sample error of the growth x seasonal-index baseline on the
    same folds as the models, per target and fold, with the fold mean."""
    preds = baseline_predictions(finance_fold_rows(spark, data_dir))
    return with_mean_fold(forecast_metrics(preds, ["target", "fold"]), ["target"])


# --- the same questions as DuckDB SQL, for tests --------------------------

_FOLDS = """days AS (
  SELECT date, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS position, count(*) OVER () AS n
  FROM (SELECT DISTINCT date FROM daily_revenue WHERE date >= DATE '2019-01-01')),
folds AS (
  SELECT CAST(f.fold AS INTEGER) AS fold, d.date, d.position,
         CASE WHEN d.position <= d.n - (2 - f.fold) * 548 THEN 'train' ELSE 'valid' END AS role
  FROM days d CROSS JOIN (VALUES (0), (1)) f(fold)
  WHERE d.n - (2 - f.fold) * 548 >= 1 AND d.position <= d.n - (2 - f.fold) * 548 + 548)"""

TIME_SERIES_FOLDS_SQL = f"WITH {_FOLDS}\nSELECT fold, date, position, role FROM folds"

_FOLD_METRICS = """m AS (
  SELECT target, fold, CAST(count(*) AS BIGINT) AS rows, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
         1 - avg((y - p) * (y - p)) / var_pop(y) AS r2,
         100.0 * avg(abs(y - p) / abs(y)) FILTER (WHERE y <> 0) AS mape_pct
  FROM pred WHERE p IS NOT NULL GROUP BY target, fold)
SELECT * FROM m
UNION ALL
SELECT target, -1, CAST(sum(rows) AS BIGINT), avg(mae), avg(rmse), avg(r2), avg(mape_pct) FROM m GROUP BY target"""

PROFILE_BACKTEST_METRICS_SQL = f"""WITH {_FOLDS},
series AS (
  SELECT 'revenue' AS target, date, CAST(revenue AS DOUBLE) AS y FROM (SELECT DISTINCT * FROM daily_revenue)
  UNION ALL SELECT 'cogs', date, CAST(cogs AS DOUBLE) FROM (SELECT DISTINCT * FROM daily_revenue)),
rows_ AS (SELECT s.target, f.fold, f.role, s.date, s.y FROM series s JOIN folds f ON s.date = f.date),
md AS (SELECT target, fold, month(date) AS m, day(date) AS d, avg(y) AS md_mean FROM rows_
       WHERE role = 'train' GROUP BY target, fold, month(date), day(date)),
ov AS (SELECT target, fold, avg(y) AS train_mean FROM rows_ WHERE role = 'train' GROUP BY target, fold),
pred AS (
  SELECT v.target, v.fold, v.y, COALESCE(md.md_mean, ov.train_mean) AS p
  FROM rows_ v LEFT JOIN md ON v.target = md.target AND v.fold = md.fold AND month(v.date) = md.m
                             AND day(v.date) = md.d
  LEFT JOIN ov ON v.target = ov.target AND v.fold = ov.fold
  WHERE v.role = 'valid' AND v.y IS NOT NULL),
{_FOLD_METRICS}"""

BASELINE_BACKTEST_METRICS_SQL = f"""WITH {_FOLDS},
series AS (
  SELECT 'revenue' AS target, date, CAST(revenue AS DECIMAL(38,2)) AS y FROM (SELECT DISTINCT * FROM daily_revenue)
  UNION ALL SELECT 'cogs', date, CAST(cogs AS DECIMAL(38,2)) FROM (SELECT DISTINCT * FROM daily_revenue)),
rows_ AS (SELECT s.target, f.fold, f.role, s.date, s.y FROM series s JOIN folds f ON s.date = f.date),
tr AS (SELECT target, fold, date, y FROM rows_ WHERE role = 'train'),
span AS (SELECT target, fold,
                year(max(date)) - CASE WHEN month(max(date)) = 12 THEN 0 ELSE 1 END AS base_year,
                year(min(date)) + CASE WHEN month(min(date)) = 1 THEN 0 ELSE 1 END AS first_full
         FROM tr GROUP BY target, fold),
tot AS (
  SELECT t.target, t.fold, year(t.date) AS yr, sum(t.y) AS total, s.base_year
  FROM tr t JOIN span s ON t.target = s.target AND t.fold = s.fold
  GROUP BY t.target, t.fold, year(t.date), s.base_year, s.first_full
  HAVING year(t.date) BETWEEN s.first_full AND s.base_year),
lvl AS (SELECT target, fold, base_year, CAST(total AS DOUBLE) / 365.0 AS level FROM tot WHERE yr = base_year),
fac AS (
  SELECT target, fold, CAST(total AS DOUBLE)
         / NULLIF(CAST(lag(total) OVER (PARTITION BY target, fold ORDER BY yr) AS DOUBLE), 0) AS f FROM tot),
gr AS (SELECT target, fold, CASE WHEN count(f) > 0 THEN pow(product(f), 1.0 / count(f)) END AS growth
       FROM fac GROUP BY target, fold),
ratio AS (
  SELECT target, fold, date,
         CAST(y AS DOUBLE) / NULLIF(avg(CAST(y AS DOUBLE)) OVER (PARTITION BY target, fold, year(date)), 0) AS r
  FROM tr),
sidx AS (SELECT target, fold, month(date) AS m, day(date) AS d, avg(r) AS idx FROM ratio
         GROUP BY target, fold, month(date), day(date)),
pred AS (
  SELECT v.target, v.fold, CAST(v.y AS DOUBLE) AS y,
         l.level * pow(COALESCE(g.growth, 1.0), year(v.date) - l.base_year) * COALESCE(s.idx, 1.0) AS p
  FROM rows_ v
  LEFT JOIN lvl l ON v.target = l.target AND v.fold = l.fold
  LEFT JOIN gr g ON v.target = g.target AND v.fold = g.fold
  LEFT JOIN sidx s ON v.target = s.target AND v.fold = s.fold AND month(v.date) = s.m AND day(v.date) = s.d
  WHERE v.role = 'valid' AND v.y IS NOT NULL),
{_FOLD_METRICS}"""
