"""Forecast error metrics as one grouped aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.functions.columns import as_double


def forecast_metrics(df: DataFrame, by, y: str = "y", p: str = "prediction") -> DataFrame:
    """MAE, RMSE, R2 (1 - MSE / population variance of y) and MAPE in
    percent per group, over rows where both y and the prediction exist;
    MAPE skips rows with y = 0."""
    yy, pp = as_double(y), as_double(p)
    scored = df.where(yy.isNotNull() & pp.isNotNull())
    err = yy - pp
    return (scored.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg(F.abs(err)).alias("mae"),
                 F.sqrt(F.avg(err * err)).alias("rmse"),
                 (F.lit(1.0) - F.try_divide(F.avg(err * err), F.var_pop(yy))).alias("r2"),
                 (F.lit(100.0) * F.avg(F.when(yy != 0, F.abs(err) / F.abs(yy)))).alias("mape_pct")))


def with_mean_fold(metrics: DataFrame, keys, fold: str = "fold") -> DataFrame:
    """Append one row per key with fold -1: the unweighted mean of the fold
    metrics and the summed rows."""
    mean = (metrics.groupBy(*keys)
            .agg(F.lit(-1).alias(fold), F.sum("rows").alias("rows"), F.avg("mae").alias("mae"),
                 F.avg("rmse").alias("rmse"), F.avg("r2").alias("r2"), F.avg("mape_pct").alias("mape_pct")))
    return metrics.unionByName(mean.select(*metrics.columns))
