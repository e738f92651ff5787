"""Writers for marts, forecasts and metric bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> None:
    """Write a mart as a Parquet table, optionally partitioned (by date
    or category) so later reads prune partitions."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_row(df: DataFrame, path: str) -> None:
    """Write a one-row metric frame as a single UTF-8 JSON object (nulls
    kept) in the folder ``path``, with Spark's writer so the path may be on
    any storage the cluster shares. The frame has one row by construction;
    the written object is read back and counted to make sure."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)
    written = df.sparkSession.read.schema(df.schema).json(path).count()
    if written != 1:
        raise ValueError(f"expected one metric row, got {written}")


def write_forecast_csv(forecast: DataFrame, path: str, columns=("date", "revenue", "cogs"),
                       header=("Date", "Revenue", "COGS")) -> None:
    """Write a horizon forecast as CSV in position order with the given
    header and ISO dates; one file, since a horizon is a bounded number of
    days."""
    out = (forecast.select("position", *[F.col(c).alias(h) for c, h in zip(columns, header)])
           .withColumn(header[0], F.date_format(header[0], "yyyy-MM-dd"))
           .repartition(1).sortWithinPartitions("position").drop("position"))
    out.write.mode("overwrite").option("header", True).csv(path)


def write_partitioned_csv(df: DataFrame, path: str, partition_by) -> None:
    """Write per-series forecasts as CSV partitioned by the series key."""
    df.write.mode("overwrite").option("header", True).partitionBy(*partition_by).csv(path)


def check_horizon_alignment(spark, written_path: str, horizon: DataFrame, date_header: str = "Date") -> int:
    """Number of positions where the written file's dates differ from the
    horizon's; 0 means aligned. The written file is numbered in file order."""
    written = (spark.read.option("header", True).csv(written_path)
               .coalesce(1)
               .select(F.to_date(date_header).alias("written"))
               .withColumn("position", (F.monotonically_increasing_id() + 1).cast("int")))
    joined = horizon.join(written, "position", "full")
    return joined.agg(F.count_if(~F.col("date").eqNullSafe(F.col("written")))).first()[0]
