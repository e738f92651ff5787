"""Split the raw exports into clean rows and quarantined rows with their faults.

Uses the rules of the quality audits: forbidden signs, fields that contradict
each other, and references without a parent. Every table is read, checked and
written once; rows that are equal in every column are kept once with their
number. Parents are looked up in the stored tables, so a quarantined parent
still counts as found.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendora.plans.quality import CROSS_FIELD_RULES, DIMENSION_PARENTS, FOREIGN_KEYS, SIGN_RULES
from vendora.session import checkpoint_dir, smaller_tasks
from vendora.sources.tables import load_tables

TABLES = ("products", "customers", "shop_orders", "order_items", "payments", "shipments", "order_returns", "inventory",
          "web_traffic")
#: Shipments without a delivery date are still under way.
NO_FAULTS = ("order_id not null and delivery_date null",)
#: Equal rows of these tables are separate facts, not copies.
WITHOUT_COPIES = ("order_items",)


def row_rules(table: str) -> dict[str, str]:
    """Predicates that mark a faulty row, by name."""
    rules = {rule: rule for rule in SIGN_RULES.get(table, [])} | CROSS_FIELD_RULES.get(table, {})
    return {name: predicate for name, predicate in rules.items() if name not in NO_FAULTS}


def references(table: str) -> list[tuple[str, str, str, bool]]:
    """(column, parent, parent column, optional) of every reference of a table."""
    return [tuple(key) for child, *key in FOREIGN_KEYS if child == table]


def _once(rows: DataFrame, table: str) -> DataFrame:
    """The different rows of a table with ``equal_rows``, their number.

    Rows that will look for a parent in a large table move to its key at once:
    equal rows have equal keys, so that one shuffle serves both.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    keys = [column for column, parent, *_ in references(table) if parent not in DIMENSION_PARENTS]
    if not keys:
        return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("equal_rows"))
    equal = Window.partitionBy(*columns).orderBy(columns[0])
    every = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (rows.repartition(keys[0])
            .select(*columns, F.count(F.lit(1)).over(every).alias("equal_rows"), F.row_number().over(equal).alias("_copy"))
            .where("_copy = 1").drop("_copy"))


def with_faults(tables, table: str) -> DataFrame:
    """The different rows of a table with ``equal_rows``, their number, and ``broken_rules``, names of all rules they break.

    Order lines are never merged.
    """
    rows = tables[table]
    columns = rows.columns
    if table in WITHOUT_COPIES:
        rows = rows.withColumn("equal_rows", F.lit(1).cast("long"))
    else:
        rows = _once(rows, table)
    broken: list[Column] = [F.when(F.expr(predicate), F.lit(name)) for name, predicate in row_rules(table).items()]
    for number, (column, parent, key, optional) in enumerate(references(table)):
        found = tables[parent].select(F.col(key).alias(f"parent_{number}")).where(F.col(key).isNotNull()).distinct()
        if parent not in DIMENSION_PARENTS:
            # A task then holds the keys of its parents, and not all its rows in sorted order.
            found = found.hint("shuffle_hash")
        rows = rows.join(found, F.col(column) == F.col(f"parent_{number}"), "left")
        orphan = F.col(f"parent_{number}").isNull() & (F.col(column).isNotNull() if optional else F.lit(True))
        broken.append(F.when(orphan, F.lit(f"{column} not in {parent}")))
    names = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return rows.select(*[F.col(f"`{c}`") for c in columns], "equal_rows", names.alias("broken_rules"))


def write_quarantine(tables, path: str, names=TABLES) -> None:
    """Write every table to ``path``/table, with clean and quarantined rows in separate partitions."""
    for table in names:
        verdict = F.when(F.size("broken_rules") > 0, "quarantined").otherwise("clean")
        rows = with_faults(tables, table).withColumn("verdict", verdict)
        # Tasks sort their rows twice, for copies and for the verdict, so each gets fewer of them.
        with smaller_tasks(rows.sparkSession, 4):
            rows.write.partitionBy("verdict").parquet(f"{path}/{table}")


def _written(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{table}")


def clean_rows(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The clean rows of a written table, with its own columns."""
    return _written(spark, path, table).where("verdict = 'clean'").drop("equal_rows", "broken_rules", "verdict")


def quarantined_rows(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The quarantined rows of a written table, with ``broken_rules``."""
    return _written(spark, path, table).where("verdict = 'quarantined'").drop("equal_rows", "verdict")


def quarantine_report(spark: SparkSession, path: str, names=TABLES) -> DataFrame:
    """Stored, repeated, quarantined and clean rows of every written table."""
    parts = []
    for table in names:
        rows = F.count(F.lit(1))
        stored = F.coalesce(F.sum("equal_rows"), F.lit(0))
        parts.append(_written(spark, path, table).agg(
            F.lit(table).alias("table_name"), stored.alias("stored_rows"), (stored - rows).alias("repeated_rows"),
            F.count_if(F.col("verdict") == "quarantined").alias("quarantined_rows"),
            F.count_if(F.col("verdict") == "clean").alias("clean_rows")))
    return reduce(DataFrame.unionByName, parts)


def quarantine_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all exports into a new folder beside the checkpoints, and report the rows of each table."""
    path = f"{checkpoint_dir(spark)}/quarantine-{uuid.uuid4().hex}"
    write_quarantine(load_tables(spark, data_dir), path)
    return quarantine_report(spark, path)


# --- the same question as DuckDB SQL, for tests ---------------------------

def _faulty_sql(table: str) -> str:
    parts = [f"coalesce({predicate}, false)" for predicate in row_rules(table).values()]
    for column, parent, key, optional in references(table):
        missing = f"NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = r.{column})"
        parts.append(f"(r.{column} IS NOT NULL AND {missing})" if optional else missing)
    return " OR ".join(parts) or "false"


def _table_sql(table: str) -> str:
    rows = f"(SELECT *, 1 AS equal_rows FROM {table})" if table in WITHOUT_COPIES else \
        f"(SELECT *, count(*) AS equal_rows FROM {table} GROUP BY ALL)"
    return (f"SELECT '{table}' AS table_name, CAST(sum(equal_rows) AS BIGINT) AS stored_rows, "
            f"CAST(sum(equal_rows) - count(*) AS BIGINT) AS repeated_rows, "
            f"count(*) FILTER (WHERE faulty) AS quarantined_rows, count(*) FILTER (WHERE NOT faulty) AS clean_rows "
            f"FROM (SELECT equal_rows, {_faulty_sql(table)} AS faulty FROM {rows} r)")


QUARANTINE_EXPORTS_SQL = " UNION ALL ".join(_table_sql(table) for table in TABLES)
