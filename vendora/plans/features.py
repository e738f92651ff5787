"""Forecast features: calendar, cyclic, Lunar New Year, shopping days and
seasonal profiles learnt from training rows.

Frames are keyed: ``keys`` (for example the backtest fold) travel with every
date and every training row, so profiles learnt on one fold's training rows
only ever reach that fold's dates. Everything is built-in expressions and
joins on small aggregates; there is no per-row Python.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendora.functions.calendar import TET_DATES, nearest_anchor_distance, shopping_flags
from vendora.functions.columns import as_double, flag, pearson
from vendora.functions.dates import is_month_end, weekday
from vendora.plans.marts import daily_series
from vendora.plans.timeseries import TARGETS, long_series
from vendora.sources.tables import load_tables

TRAIN_START = "2019-01-01"

CALENDAR_COLUMNS = ("month", "day", "dow", "doy", "week", "quarter", "is_weekend", "is_month_start",
                    "is_month_end")
CYCLIC_COLUMNS = ("month_sin", "month_cos", "dow_sin", "dow_cos", "doy_sin", "doy_cos")
TET_COLUMNS = ("days_from_tet", "is_tet_week", "is_pre_tet", "is_pre_tet2", "is_post_tet", "is_post_tet2",
               "tet_x_weekend")
SHOPPING_COLUMNS = ("is_1111", "is_1212", "is_0803", "is_2010", "is_2011", "is_christmas", "is_black_friday",
                    "is_0209", "is_3004", "is_0105", "is_payday")
PROFILE_COLUMNS = tuple(f"{p}_{t}" for p in ("md", "mdow") for t in TARGETS)
FEATURE_COLUMNS = CALENDAR_COLUMNS + CYCLIC_COLUMNS + PROFILE_COLUMNS + TET_COLUMNS + SHOPPING_COLUMNS


def calendar_features(dates: DataFrame) -> DataFrame:
    """Calendar parts (Monday = 0) and sine/cosine encodings of month, weekday
    and day of year."""
    d = F.col("date")
    two_pi = 2 * math.pi
    out = dates.withColumns({
        "month": F.month(d), "day": F.dayofmonth(d), "dow": weekday(d), "doy": F.dayofyear(d),
        "week": F.weekofyear(d), "quarter": F.quarter(d),
        "is_weekend": flag(weekday(d) >= 5), "is_month_start": flag(F.dayofmonth(d) == 1),
        "is_month_end": flag(is_month_end(d)),
    })
    return out.withColumns({
        "month_sin": F.sin(two_pi * F.col("month") / 12), "month_cos": F.cos(two_pi * F.col("month") / 12),
        "dow_sin": F.sin(two_pi * F.col("dow") / 7), "dow_cos": F.cos(two_pi * F.col("dow") / 7),
        "doy_sin": F.sin(two_pi * F.col("doy") / 365.25), "doy_cos": F.cos(two_pi * F.col("doy") / 365.25),
    })


def tet_features(dates: DataFrame, anchors=TET_DATES) -> DataFrame:
    """Signed distance to the nearest Lunar New Year under 365 days away and
    window flags around it; all flags 0 when no anchor is that close."""
    t = F.col("days_from_tet")
    out = dates.withColumn("days_from_tet", nearest_anchor_distance("date", anchors))
    return out.withColumns({
        "is_tet_week": flag(t.between(-7, 7)), "is_pre_tet": flag(t.between(-14, -1)),
        "is_pre_tet2": flag(t.between(-21, -15)), "is_post_tet": flag(t.between(1, 14)),
        "is_post_tet2": flag(t.between(15, 21)),
        "tet_x_weekend": flag(t.between(-7, 7) & (weekday("date") >= 5)),
    })


def shopping_event_flags(dates: DataFrame) -> DataFrame:
    """Fixed shopping days, Black Friday and payday as 0/1 flags."""
    return dates.withColumns(shopping_flags("date"))


def training_rows(series: DataFrame, start: str = TRAIN_START) -> DataFrame:
    """The current regime: series rows from ``start`` on."""
    return series.where(F.col("date") >= F.to_date(F.lit(start)))


def seasonal_profiles(train: DataFrame, keys=()) -> DataFrame:
    """Mean y per (month, day of month) and per (month, weekday)."""
    y = as_double("y")
    md = (train.groupBy(*keys, "target", F.lit("month_day").alias("profile"), F.month("date").alias("month"),
                        F.dayofmonth("date").alias("slot"))
          .agg(F.count(F.lit(1)).alias("rows"), F.avg(y).alias("value")))
    mdow = (train.groupBy(*keys, "target", F.lit("month_dow").alias("profile"), F.month("date").alias("month"),
                          weekday("date").alias("slot"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(y).alias("value")))
    return md.unionByName(mdow)


def leave_year_out_profile(train: DataFrame, keys=(), fallback: str = "other_years") -> DataFrame:
    """(month, day) mean of y over the other years of each cell.

    With no other year in the cell, ``fallback="other_years"`` gives the
    target's overall mean without the row's year, (G - s) / max(M - n, 1).
    That value is a linear function of the row's own target whenever the
    training rows span one year, so model features use
    ``fallback="none"`` (null, later filled with the training mean).
    """
    cells = (train.where(F.col("y").isNotNull())
             .groupBy(*keys, "target", F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
                      F.year("date").alias("year"))
             .agg(F.sum(as_double("y")).alias("s"), F.count(F.lit(1)).alias("n")))
    cell = Window.partitionBy(*keys, "target", "month", "day")
    series = Window.partitionBy(*keys, "target")
    big_s, big_n = F.sum("s").over(cell), F.sum("n").over(cell)
    g, m = F.sum("s").over(series), F.sum("n").over(series)
    others = (g - F.col("s")) / F.greatest(m - F.col("n"), F.lit(1))
    value = F.when(big_n > F.col("n"), (big_s - F.col("s")) / (big_n - F.col("n"))) \
        .otherwise(others if fallback == "other_years" else F.lit(None).cast("double"))
    return cells.select(*keys, "target", "month", "day", "year", value.alias("value"))


def _wide_profile(profile: DataFrame, keys, on) -> DataFrame:
    return profile.groupBy(*keys, *on).agg(
        *[F.max(F.when(F.col("target") == t, F.col("value"))).alias(t) for t in TARGETS])


def feature_matrix(frame: DataFrame, train: DataFrame, keys=(), oof: bool = False) -> DataFrame:
    """The 37 feature columns for every (keys, date) of ``frame``.

    Profiles come from ``train`` rows of the same keys only. With ``oof`` the
    (month, day) profile of a date is its leave-year-out value (training
    dates) or the training mean (other dates, and cells seen in one year
    only, so no feature is computed from the row's own target). Remaining gaps are filled with
    the column mean over the frame's rows of the same keys.
    """
    keys = list(keys)
    base = shopping_event_flags(tet_features(calendar_features(frame)))
    profiles = seasonal_profiles(train, keys)
    md = _wide_profile(profiles.where(F.col("profile") == "month_day")
                       .withColumnRenamed("slot", "day"), keys, ["month", "day"])
    mdow = _wide_profile(profiles.where(F.col("profile") == "month_dow")
                         .withColumnRenamed("slot", "dow"), keys, ["month", "dow"])
    md = md.select(*keys, "month", "day", *[F.col(t).alias(f"md_{t}") for t in TARGETS])
    mdow = mdow.select(*keys, "month", "dow", *[F.col(t).alias(f"mdow_{t}") for t in TARGETS])
    out = base.join(mdow, [*keys, "month", "dow"], "left")
    if oof:
        loo = _wide_profile(leave_year_out_profile(train, keys, fallback="none"), keys,
                            ["month", "day", "year"])
        loo = loo.select(*keys, "month", "day", "year", *[F.col(t).alias(f"md_{t}") for t in TARGETS])
        means = train.groupBy(*keys).agg(
            *[F.avg(F.when(F.col("target") == t, as_double("y"))).alias(f"mean_{t}") for t in TARGETS])
        out = (out.withColumn("year", F.year("date")).join(loo, [*keys, "month", "day", "year"], "left")
               .join(means, keys, "left") if keys else
               out.withColumn("year", F.year("date")).join(loo, ["month", "day", "year"], "left")
               .crossJoin(F.broadcast(means)))
        out = out.withColumns({f"md_{t}": F.coalesce(f"md_{t}", f"mean_{t}") for t in TARGETS})
    else:
        out = out.join(md, [*keys, "month", "day"], "left")
    w = Window.partitionBy(*keys)
    out = out.withColumns({c: F.coalesce(F.col(c), F.avg(c).over(w)) for c in PROFILE_COLUMNS})
    return out.select(*keys, "date", *FEATURE_COLUMNS)


def leakage_probe(train: DataFrame, keys=(), tol: float = 1e-6) -> DataFrame:
    """Share of training rows whose leave-year-out profile equals the target,
    and their correlation."""
    keys = list(keys)
    loo = leave_year_out_profile(train, keys)
    rows = (train.where(F.col("y").isNotNull())
            .select(*keys, "target", F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
                    F.year("date").alias("year"), as_double("y").alias("y"))
            .join(loo, [*keys, "target", "month", "day", "year"])
            .where(F.col("value").isNotNull()))
    return (rows.groupBy(*keys, "target")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg((F.abs(F.col("value") - F.col("y")) < tol).cast("double")).alias("equal_share"),
                 pearson("value", "y").alias("correlation")))


# --- jobs -----------------------------------------------------------------

def _dates(spark, data_dir):
    return daily_series(load_tables(spark, data_dir)["daily_revenue"]).select("date").distinct()


def _train(spark, data_dir):
    return training_rows(long_series(daily_series(load_tables(spark, data_dir)["daily_revenue"])))


def calendar_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_features(_dates(spark, data_dir)).select("date", *CALENDAR_COLUMNS, *CYCLIC_COLUMNS)


def tet_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tet_features(_dates(spark, data_dir)).select("date", *TET_COLUMNS)


def shopping_event_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shopping_event_flags(_dates(spark, data_dir)).select("date", *SHOPPING_COLUMNS)


def seasonal_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_profiles(_train(spark, data_dir))


def leave_year_out_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return leave_year_out_profile(_train(spark, data_dir))


def feature_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every date of the series. Profiles come from the training
    window; its own dates get the (month, day) profile without their year, so
    that it never holds the row's own target."""
    train, dates = _train(spark, data_dir), _dates(spark, data_dir)
    own = train.select("date").distinct()
    return feature_matrix(own, train, oof=True).unionByName(feature_matrix(dates.join(own, "date", "left_anti"), train))


def leakage_probe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return leakage_probe(_train(spark, data_dir))


# --- the same questions as DuckDB SQL, for tests --------------------------

_DATES = "dates AS (SELECT DISTINCT date FROM daily_revenue)"
_TRAIN = """train AS (
  SELECT 'revenue' AS target, date, revenue AS y FROM (SELECT DISTINCT * FROM daily_revenue)
  WHERE date >= DATE '2019-01-01'
  UNION ALL SELECT 'cogs', date, cogs FROM (SELECT DISTINCT * FROM daily_revenue) WHERE date >= DATE '2019-01-01')"""

CALENDAR_FEATURES_SQL = f"""
WITH {_DATES}, c AS (
  SELECT date, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
         CAST(isodow(date) - 1 AS INTEGER) AS dow, CAST(dayofyear(date) AS INTEGER) AS doy,
         CAST(weekofyear(date) AS INTEGER) AS week, CAST(quarter(date) AS INTEGER) AS quarter,
         CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend, CAST(day(date) = 1 AS INTEGER) AS is_month_start,
         CAST(date = last_day(date) AS INTEGER) AS is_month_end
  FROM dates)
SELECT *, sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
       sin(2 * pi() * dow / 7) AS dow_sin, cos(2 * pi() * dow / 7) AS dow_cos,
       sin(2 * pi() * doy / 365.25) AS doy_sin, cos(2 * pi() * doy / 365.25) AS doy_cos
FROM c"""

TET_FEATURES_SQL = f"""
WITH {_DATES},
anchors AS (SELECT CAST(a AS DATE) AS anchor FROM (VALUES {', '.join(f"('{a}')" for a in TET_DATES)}) v(a)),
best AS (
  SELECT d.date, arg_min(CAST(d.date - a.anchor AS INTEGER), abs(d.date - a.anchor) * 100000
                         + (a.anchor - DATE '2000-01-01')) AS t
  FROM dates d LEFT JOIN anchors a ON abs(d.date - a.anchor) < 365 GROUP BY d.date)
SELECT date, t AS days_from_tet,
       CAST(COALESCE(t BETWEEN -7 AND 7, false) AS INTEGER) AS is_tet_week,
       CAST(COALESCE(t BETWEEN -14 AND -1, false) AS INTEGER) AS is_pre_tet,
       CAST(COALESCE(t BETWEEN -21 AND -15, false) AS INTEGER) AS is_pre_tet2,
       CAST(COALESCE(t BETWEEN 1 AND 14, false) AS INTEGER) AS is_post_tet,
       CAST(COALESCE(t BETWEEN 15 AND 21, false) AS INTEGER) AS is_post_tet2,
       CAST(COALESCE(t BETWEEN -7 AND 7 AND isodow(date) >= 6, false) AS INTEGER) AS tet_x_weekend
FROM best"""

SHOPPING_EVENT_FLAGS_SQL = f"""
WITH {_DATES}
SELECT date,
       CAST(month(date) = 11 AND day(date) = 11 AS INTEGER) AS is_1111,
       CAST(month(date) = 12 AND day(date) = 12 AS INTEGER) AS is_1212,
       CAST(month(date) = 3 AND day(date) = 8 AS INTEGER) AS is_0803,
       CAST(month(date) = 10 AND day(date) = 20 AS INTEGER) AS is_2010,
       CAST(month(date) = 11 AND day(date) = 20 AS INTEGER) AS is_2011,
       CAST(month(date) = 12 AND day(date) = 25 AS INTEGER) AS is_christmas,
       CAST(month(date) = 11 AND day(date) BETWEEN 23 AND 29 AND isodow(date) = 5 AS INTEGER) AS is_black_friday,
       CAST(month(date) = 9 AND day(date) = 2 AS INTEGER) AS is_0209,
       CAST(month(date) = 4 AND day(date) = 30 AS INTEGER) AS is_3004,
       CAST(month(date) = 5 AND day(date) = 1 AS INTEGER) AS is_0105,
       CAST(day(date) = 25 OR date = last_day(date) AS INTEGER) AS is_payday
FROM dates"""

SEASONAL_PROFILES_SQL = f"""
WITH {_TRAIN}
SELECT target, 'month_day' AS profile, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS slot,
       CAST(count(*) AS BIGINT) AS rows, avg(CAST(y AS DOUBLE)) AS value
FROM train GROUP BY target, month(date), day(date)
UNION ALL
SELECT target, 'month_dow', CAST(month(date) AS INTEGER), CAST(isodow(date) - 1 AS INTEGER),
       CAST(count(*) AS BIGINT), avg(CAST(y AS DOUBLE))
FROM train GROUP BY target, month(date), isodow(date)"""

_LOO = """loo AS (
  SELECT target, month, day, year,
         CASE WHEN sum(n) OVER c > n THEN (sum(s) OVER c - s) / (sum(n) OVER c - n)
              ELSE (sum(s) OVER t - s) / greatest(sum(n) OVER t - n, 1) END AS value
  FROM (SELECT target, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
               CAST(year(date) AS INTEGER) AS year, sum(CAST(y AS DOUBLE)) AS s, count(*) AS n
        FROM train WHERE y IS NOT NULL GROUP BY target, month(date), day(date), year(date))
  WINDOW c AS (PARTITION BY target, month, day), t AS (PARTITION BY target))"""

LEAVE_YEAR_OUT_PROFILE_SQL = f"WITH {_TRAIN},\n{_LOO}\nSELECT * FROM loo"

LEAKAGE_PROBE_SQL = f"""WITH {_TRAIN},
{_LOO}
SELECT r.target, CAST(count(*) AS BIGINT) AS rows,
       avg(CASE WHEN abs(l.value - r.y) < 1e-6 THEN 1.0 ELSE 0.0 END) AS equal_share,
       regr_sxy(r.y, l.value) / NULLIF(sqrt(regr_sxx(r.y, l.value) * regr_syy(r.y, l.value)), 0) AS correlation
FROM (SELECT target, month(date) AS month, day(date) AS day, year(date) AS year, CAST(y AS DOUBLE) AS y
      FROM train WHERE y IS NOT NULL) r
JOIN loo l ON r.target = l.target AND r.month = l.month AND r.day = l.day AND r.year = l.year
WHERE l.value IS NOT NULL
GROUP BY r.target"""
