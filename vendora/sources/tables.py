"""Fixed schemas of the raw exports and the table loader.

Every raw table is read with its published column names and types, bound by
name: a stored column with another physical type is cast to the declared
one, a declared column missing from the file reads as null, and columns the
schema does not know are kept at the end. Every column is nullable so that
the audits can see bad rows. Parquet is the default format; CSV exports with
a header are read with the same schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "tinyint": T.ByteType(),
    "string": T.StringType(), "date": T.DateType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def _schema(spec: str) -> T.StructType:
    """Parse ``"name type, name type"`` into a nullable StructType."""
    fields = []
    for part in spec.split(", "):
        name, dtype = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(dtype.strip()), True))
    return T.StructType(fields)


# Published column names and types of the twelve raw exports.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "zip_areas": _schema("zip bigint, city string, region string, district string"),
    "products": _schema(
        "product_id bigint, product_name string, category string, segment string, size string, "
        "color string, price decimal(12,2), cogs decimal(12,2)"),
    "promotions": _schema(
        "promo_id string, promo_name string, promo_type string, discount_value decimal(12,2), "
        "start_date date, end_date date, applicable_category string, promo_channel string, "
        "stackable_flag tinyint, min_order_value double"),
    "inventory": _schema(
        "snapshot_date date, product_id bigint, stock_on_hand bigint, units_received bigint, "
        "units_sold bigint, stockout_days bigint, days_of_supply decimal(12,2), fill_rate decimal(8,4), "
        "stockout_flag tinyint, overstock_flag tinyint, reorder_flag tinyint, "
        "sell_through_rate decimal(8,4), year bigint, month bigint, category string"),
    "web_traffic": _schema(
        "date date, sessions bigint, unique_visitors bigint, page_views bigint, bounce_rate decimal(8,4), "
        "avg_session_duration_sec decimal(12,2), traffic_source string"),
    "daily_revenue": _schema("date date, revenue decimal(14,2), cogs decimal(14,2)"),
    "shop_orders": _schema(
        "order_id bigint, customer_id bigint, zip bigint, order_date date, order_status string, "
        "payment_method string, device_type string, order_source string"),
    "customers": _schema(
        "customer_id bigint, zip bigint, city string, signup_date date, gender string, "
        "age_group string, acquisition_channel string"),
    "order_items": _schema(
        "order_id bigint, product_id bigint, quantity bigint, unit_price decimal(12,2), "
        "discount_amount decimal(12,2), promo_id string, promo_id_2 string"),
    "payments": _schema(
        "order_id bigint, payment_method string, payment_value decimal(12,2), installments bigint"),
    "shipments": _schema(
        "order_id bigint, ship_date date, delivery_date date, shipping_fee decimal(12,2)"),
    "order_returns": _schema(
        "return_id string, order_id bigint, product_id bigint, return_date date, return_reason string, "
        "return_quantity bigint, refund_amount decimal(12,2)"),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema`` by column name, keeping unknown columns.

    Casting a column to the type it already has is removed by the optimizer,
    so the scan keeps its pushed filters and pruned columns.
    """
    present = {f.name.lower(): f.name for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{source}`").cast(field.dataType).alias(field.name))
    declared = {f.name.lower() for f in schema.fields}
    extras = [F.col(f"`{f.name}`") for f in df.schema.fields if f.name.lower() not in declared]
    return df.select(*cols, *extras)


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its fixed schema.

    ``fmt`` is ``parquet`` (default) or ``csv`` (header row, values parsed by
    the declared types).
    """
    schema = RAW_SCHEMAS[name]
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        raw = (spark.read.option("header", True).option("mode", "PERMISSIVE")
               .option("dateFormat", "yyyy-MM-dd").csv(path))
        # CSV values arrive as text; casting text to numbers or dates must not
        # fail on one bad cell, so use try_cast semantics there.
        present = {f.name.lower(): f.name for f in raw.schema.fields}
        cols = []
        for field in schema.fields:
            source = present.get(field.name.lower())
            if source is None:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            else:
                cols.append(F.col(f"`{source}`").try_cast(field.dataType).alias(field.name))
        declared = {f.name.lower() for f in schema.fields}
        extras = [F.col(f"`{f.name}`") for f in raw.schema.fields if f.name.lower() not in declared]
        return raw.select(*cols, *extras)
    return bind_schema(spark.read.parquet(path), schema)


class Tables(dict):
    """Raw tables by name, read lazily on first use."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        super().__init__()
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt

    def __missing__(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.data_dir, name, self.fmt)
        self[name] = df
        return df


def load_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Tables:
    """A lazy mapping from raw table name to its DataFrame."""
    return Tables(spark, data_dir, fmt)


def register_tables(spark: SparkSession, data_dir: str, names=RAW_TABLES,
                    fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read each table and register it as a temporary view under its name."""
    tables = {}
    for name in names:
        df = read_table(spark, data_dir, name, fmt)
        df.createOrReplaceTempView(name)
        tables[name] = df
    return tables


def describe_tables(spark: SparkSession, names=RAW_TABLES) -> DataFrame:
    """One row per (table, column) of the registered views: position and type."""
    rows = []
    for name in names:
        for pos, field in enumerate(spark.table(name).schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count per table, as one union of single-row aggregates."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all twelve raw exports with fixed schemas, register them as views
    and report each table's row and column count."""
    tables = register_tables(spark, data_dir)
    return table_shapes(tables)


LOAD_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST({len(schema.fields)} AS INTEGER) AS column_count FROM {name}"
    for name, schema in RAW_SCHEMAS.items()
)
