"""Data-quality audits of the raw exports.

Audits only report: each returns one named row per check with a violation
count, never drops or fixes rows and never raises. Rules are declared as
data (a check name and a Spark SQL predicate that marks a violating row),
and every rule of one table is evaluated in a single aggregate, so each
table is scanned once per audit. Comparisons follow SQL logic: a rule on a
null value is not true and does not count.

Scale notes. Row rules are one partial aggregate per table (no shuffle but
the final one-row merge). References to the fixed-size dimension tables are
checked in that same pass, by left-joining each dimension's distinct keys
(Spark broadcasts them after measuring them), so a child table is read once
for its rules and those references. Key audits use exact distinct counts,
which shuffle on the key. References to large parents (orders, customers)
are counted by grouping the keys of the parent and its children once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.operators.relational import date_spine
from vendora.sources.tables import RAW_TABLES, load_tables

# Required (non-null) columns of each raw table.
REQUIRED_COLUMNS = {
    "products": ["product_id", "product_name", "price"],
    "customers": ["customer_id", "zip", "signup_date"],
    "promotions": ["promo_id", "promo_name", "start_date"],
    "zip_areas": ["zip", "city", "region"],
    "shop_orders": ["order_id", "order_date", "customer_id"],
    "order_items": ["order_id", "product_id", "quantity"],
    "payments": ["order_id", "payment_method", "payment_value"],
    "shipments": ["order_id", "ship_date", "delivery_date"],
    "order_returns": ["return_id", "order_id", "product_id"],
    "daily_revenue": ["date", "revenue", "cogs"],
    "inventory": ["snapshot_date", "product_id", "stock_on_hand"],
    "web_traffic": ["date", "sessions", "unique_visitors"],
}

# Negative or zero values the business forbids: (check name, violation predicate).
SIGN_RULES = {
    "products": ["price < 0", "cogs < 0", "price = 0"],
    "order_items": ["quantity <= 0", "unit_price < 0", "discount_amount < 0"],
    "payments": ["payment_value < 0", "installments <= 0", "payment_value = 0"],
    "shipments": ["shipping_fee < 0"],
    "order_returns": ["return_quantity <= 0", "refund_amount < 0", "refund_amount = 0"],
    "inventory": ["stock_on_hand < 0", "units_received < 0", "units_sold < 0"],
    "web_traffic": ["sessions < 0", "unique_visitors < 0", "page_views < 0"],
}

# Allowed value sets and ranges: check name -> violation predicate.
DOMAIN_RULES = {
    "products": {"cogs >= price": "cogs >= price"},
    "promotions": {
        "promo_type not in ('percentage', 'fixed')": "promo_type NOT IN ('percentage', 'fixed')",
        "discount_value < 0": "discount_value < 0",
        "end_date < start_date": "end_date < start_date",
    },
    "web_traffic": {"bounce_rate < 0 or > 1": "bounce_rate < 0 OR bounce_rate > 1"},
    "payments": {"installments > 24": "installments > 24"},
}

# Fields that contradict each other within one row.
CROSS_FIELD_RULES = {
    "order_items": {"discount_amount > unit_price * quantity": "discount_amount > unit_price * quantity"},
    "order_returns": {
        "refund_amount > 0 and return_quantity = 0": "refund_amount > 0 AND return_quantity = 0",
        "refund_amount = 0 and return_quantity > 0": "refund_amount = 0 AND return_quantity > 0",
    },
    "shipments": {
        "delivery_date not null and ship_date null": "delivery_date IS NOT NULL AND ship_date IS NULL",
        "delivery_date < ship_date": "delivery_date < ship_date",
        "order_id not null and delivery_date null": "order_id IS NOT NULL AND delivery_date IS NULL",
    },
}

# Main numeric columns to profile.
PROFILE_COLUMNS = {
    "products": ["price", "cogs"],
    "order_items": ["quantity", "unit_price"],
    "payments": ["payment_value", "installments"],
    "order_returns": ["return_quantity", "refund_amount"],
    "daily_revenue": ["revenue", "cogs"],
}

# Single-column keys (shipments are not checked).
PRIMARY_KEYS = {
    "products": "product_id", "customers": "customer_id", "promotions": "promo_id",
    "zip_areas": "zip", "shop_orders": "order_id", "payments": "order_id",
    "order_returns": "return_id",
}

# Business keys of several columns.
COMPOSITE_KEYS = {
    "order_items": ["order_id", "product_id"],
    "inventory": ["snapshot_date", "product_id"],
    "daily_revenue": ["date"],
}

# (child table, child column, parent table, parent column, optional).
FOREIGN_KEYS = [
    ("customers", "zip", "zip_areas", "zip", False),
    ("shop_orders", "customer_id", "customers", "customer_id", False),
    ("shop_orders", "zip", "zip_areas", "zip", False),
    ("order_items", "order_id", "shop_orders", "order_id", False),
    ("order_items", "product_id", "products", "product_id", False),
    ("order_items", "promo_id", "promotions", "promo_id", True),
    ("order_items", "promo_id_2", "promotions", "promo_id", True),
    ("payments", "order_id", "shop_orders", "order_id", False),
    ("shipments", "order_id", "shop_orders", "order_id", False),
    ("order_returns", "order_id", "shop_orders", "order_id", False),
    ("order_returns", "product_id", "products", "product_id", False),
    ("inventory", "product_id", "products", "product_id", False),
]

# The same relations grouped by parent: (parent, column) -> {position: (child, column, optional)}.
FOREIGN_KEYS_BY_PARENT: dict[tuple[str, str], dict[int, tuple[str, str, bool]]] = {}
for _i, (_child, _ccol, _parent, _pcol, _optional) in enumerate(FOREIGN_KEYS):
    FOREIGN_KEYS_BY_PARENT.setdefault((_parent, _pcol), {})[_i] = (_child, _ccol, _optional)

# Parents of fixed size (the shop's dimension tables: 420 zip codes, 640
# products, 52 promotions at every scale). Their key sets are joined to a
# child in the same pass as the child's row rules, so the child is read once
# for both; keys of larger parents are grouped with those of their children.
DIMENSION_PARENTS = ("zip_areas", "products", "promotions")
#: Stands for the parent itself where its keys are grouped with those of its children.
PARENT = -1

# Date used for coverage: table -> (first-date column, last-date column).
COVERAGE_DATES = {
    "shop_orders": ("order_date", "order_date"),
    "promotions": ("start_date", "end_date"),
    "daily_revenue": ("date", "date"),
    "web_traffic": ("date", "date"),
    "shipments": ("ship_date", "ship_date"),
    "order_returns": ("return_date", "return_date"),
    "inventory": ("snapshot_date", "snapshot_date"),
}

DAILY_TABLES = ["daily_revenue", "web_traffic"]

SHIPMENT_STATUSES = ("shipped", "delivered", "returned")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _rule_counts(df: DataFrame, table: str, rules: dict[str, str], name_col: str,
                 count_col: str) -> DataFrame:
    """Count rows matching each predicate in one pass over ``df``."""
    counts = [F.count_if(F.expr(pred)).alias(f"r{i}") for i, pred in enumerate(rules.values())]
    packed = F.array(*[F.struct(F.lit(name).alias(name_col), F.col(f"r{i}").alias(count_col))
                       for i, name in enumerate(rules)])
    return (df.agg(*counts)
            .select(F.lit(table).alias("table_name"), F.inline(packed)))


def null_audit(tables) -> DataFrame:
    """Nulls in the required columns of each table, repeats included."""
    return _union([
        _rule_counts(tables[t], t, {c: f"`{c}` IS NULL" for c in cols}, "column_name", "null_count")
        for t, cols in REQUIRED_COLUMNS.items()])


def sign_audit(tables) -> DataFrame:
    """Rows with negative or zero values where the business forbids them."""
    return _union([
        _rule_counts(tables[t], t, {r: r for r in rules}, "check_name", "violations")
        for t, rules in SIGN_RULES.items()])


def domain_audit(tables) -> DataFrame:
    """Rows outside allowed value sets and ranges (text compared as stored)."""
    return _union([_rule_counts(tables[t], t, rules, "check_name", "violations")
                   for t, rules in DOMAIN_RULES.items()])


def cross_field_audit(tables) -> DataFrame:
    """Rows whose fields contradict each other."""
    return _union([_rule_counts(tables[t], t, rules, "check_name", "violations")
                   for t, rules in CROSS_FIELD_RULES.items()])


def numeric_profile(tables) -> DataFrame:
    """Minimum, maximum and mean (as doubles) of the main numeric columns."""
    frames = []
    for t, cols in PROFILE_COLUMNS.items():
        aggs = []
        for i, c in enumerate(cols):
            x = F.col(c).cast("double")
            aggs += [F.min(x).alias(f"mn{i}"), F.max(x).alias(f"mx{i}"), F.avg(x).alias(f"av{i}")]
        packed = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"mn{i}").alias("min_value"),
                                    F.col(f"mx{i}").alias("max_value"), F.col(f"av{i}").alias("mean_value"))
                           for i, c in enumerate(cols)])
        frames.append(tables[t].agg(*aggs).select(F.lit(t).alias("table_name"), F.inline(packed)))
    return _union(frames)


def _key_counts(df: DataFrame, table: str, keys: list[str], key_label: str,
                label_col: str) -> DataFrame:
    return (df.agg(F.count(F.lit(1)).alias("total_rows"),
                   F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_keys"))
            .select(F.lit(table).alias("table_name"), F.lit(key_label).alias(label_col),
                    "total_rows", "distinct_keys",
                    (F.col("total_rows") - F.col("distinct_keys")).alias("duplicates")))


def primary_key_audit(tables) -> DataFrame:
    """Rows, distinct non-null keys and surplus rows per single-column key;
    a null key counts as a duplicate."""
    return _union([_key_counts(tables[t], t, [k], k, "key_column") for t, k in PRIMARY_KEYS.items()])


def composite_key_audit(tables) -> DataFrame:
    """Surplus rows per business key; tuples with a null part are not keys."""
    return _union([_key_counts(tables[t], t, ks, ", ".join(ks), "key_columns")
                   for t, ks in COMPOSITE_KEYS.items()])


def _dimension_relations(child: str) -> list[tuple[str, str, str, bool]]:
    """(child column, parent, parent column, optional) of each reference from
    ``child`` to a dimension parent."""
    return [(ccol, parent, pcol, optional) for c, ccol, parent, pcol, optional in FOREIGN_KEYS
            if c == child and parent in DIMENSION_PARENTS]


def _table_pass(tables, table: str, rules: list[tuple[str, str, str]],
                dimension_keys: bool) -> DataFrame:
    """Evaluate every row rule of ``table`` (``(audit, check, predicate)``)
    and, with ``dimension_keys``, count its orphans against each dimension
    parent, all in one aggregate over one read of the table.

    Each dimension parent's distinct keys are left-joined with a marker
    column (one match at most, so rows never multiply); a row is an orphan
    when the marker is missing and its key is not null, or the reference is
    required. Spark broadcasts the key sets after measuring them. Returns
    (audit, table_name, check_name, parent_table, violations).
    """
    df = tables[table]
    checks = [(audit, check, None, F.expr(pred)) for audit, check, pred in rules]
    if dimension_keys:
        for j, (ccol, parent, pcol, optional) in enumerate(_dimension_relations(table)):
            key, hit = f"_key{j}", f"_hit{j}"
            keys = (tables[parent].select(F.col(pcol).alias(key)).where(F.col(key).isNotNull())
                    .distinct().withColumn(hit, F.lit(True)))
            df = df.join(keys, F.col(ccol) == F.col(key), "left")
            orphan = F.col(hit).isNull() & (F.col(ccol).isNotNull() if optional else F.lit(True))
            checks.append(("foreign_key_audit", ccol, parent, orphan))
    counts = [F.count_if(pred).alias(f"r{i}") for i, (_, _, _, pred) in enumerate(checks)]
    outputs = [(audit, check, parent, F.col(f"r{i}")) for i, (audit, check, parent, _) in enumerate(checks)]
    packed = F.array(*[F.struct(F.lit(audit).alias("audit"), F.lit(check).alias("check_name"),
                                F.lit(parent).cast("string").alias("parent_table"),
                                value.cast("bigint").alias("violations"))
                       for audit, check, parent, value in outputs])
    return (df.agg(*counts).select(F.inline(packed))
            .select("audit", F.lit(table).alias("table_name"), "check_name", "parent_table", "violations"))


def _large_parent_orphans(tables) -> DataFrame:
    """Orphans against parents that grow with the data (orders, customers).

    The keys of a parent and of all its children are grouped once. A group
    holds the number of child rows for each relation and whether the parent
    has the key, so a task needs memory for its different keys only, and rows
    of a frequent key, or of none, are counted before the shuffle. A child
    with several references to one parent is read once.
    """
    frames = []
    for (parent, pcol), relations in FOREIGN_KEYS_BY_PARENT.items():
        if parent in DIMENSION_PARENTS:
            continue
        by_child: dict[str, list[tuple[int, str, bool]]] = {}
        for i, (child, ccol, optional) in relations.items():
            by_child.setdefault(child, []).append((i, ccol, optional))
        rows = [tables[parent].select(F.lit(PARENT).alias("relation"), F.col(pcol).alias("k")).where(F.col("k").isNotNull())]
        for child, cols in by_child.items():
            pairs = F.array(*[F.struct(F.lit(i).alias("relation"), F.col(ccol).alias("k"),
                                       F.lit(optional).alias("optional"))
                              for i, ccol, optional in cols])
            rows.append(tables[child].select(F.inline(pairs))
                        .where(~F.col("optional") | F.col("k").isNotNull())
                        .select("relation", "k"))
        keys = _union(rows).groupBy("k").agg(
            F.max(F.col("relation") == PARENT).alias("found"),
            *[F.count_if(F.col("relation") == i).alias(f"n{i}") for i in relations])
        orphans = keys.where(~F.col("found")).agg(*[F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias(f"n{i}") for i in relations])
        frames.append(orphans.select(F.inline(F.array(*[
            F.struct(F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"), F.lit(parent).alias("parent_table"),
                     F.col(f"n{i}").alias("orphans")) for i, (child, ccol, _) in relations.items()]))))
    return _union(frames)


def _dimension_children() -> list[str]:
    return list(dict.fromkeys(c for c, _, p, _, _ in FOREIGN_KEYS if p in DIMENSION_PARENTS))


def foreign_key_audit(tables) -> DataFrame:
    """Child rows whose value matches no parent value. A null child value is
    an orphan, except in optional relations. Dimension parents are checked
    with one joined pass per child table, larger parents with one grouping
    per parent."""
    dims = [_table_pass(tables, child, [], dimension_keys=True)
            .select(F.col("table_name").alias("child_table"), F.col("check_name").alias("child_column"),
                    "parent_table", F.col("violations").alias("orphans"))
            for child in _dimension_children()]
    return _union([*dims, _large_parent_orphans(tables)])


def date_coverage(tables) -> DataFrame:
    """First and last non-null date of each dated table."""
    return _union([
        tables[t].agg(F.min(lo).alias("first_date"), F.max(hi).alias("last_date"))
        .select(F.lit(t).alias("table_name"), "first_date", "last_date")
        for t, (lo, hi) in COVERAGE_DATES.items()])


def absent_days(df: DataFrame, date: str = "date", keys=()) -> DataFrame:
    """(keys, missing_date) of the days without a row between the first and last date, for each value of ``keys``.

    Null keys are a value of their own; without keys the whole table is one series.
    """
    present = df.where(F.col(date).isNotNull()).select(*keys, F.col(date).alias("missing_date")).distinct()
    spine = (present.groupBy(*keys).agg(F.min("missing_date").alias("lo"), F.max("missing_date").alias("hi"))
             .where(F.col("lo").isNotNull())
             .select(*keys, date_spine(F.col("lo"), F.col("hi"), "missing_date")))
    there = present.select([F.col(c).alias(f"there_{c}") for c in present.columns])
    same = [F.col(c).eqNullSafe(F.col(f"there_{c}")) for c in present.columns]
    return spine.join(there, same, "left_anti")


def missing_dates(tables, names=tuple(DAILY_TABLES)) -> DataFrame:
    """Calendar days absent from each daily table between its first and last
    date; a day is present if any row carries it."""
    return _union([absent_days(tables[t]).select(F.lit(t).alias("table_name"), "missing_date") for t in names])


def _order_events(tables) -> tuple[DataFrame, DataFrame]:
    """Shipments and returns joined to their orders (inner, on order_id),
    with every column the event and status audits read, so both audits share
    one join of each."""
    orders = tables["shop_orders"].select("order_id", "order_date", "order_status")
    ships = tables["shipments"].select("order_id", "ship_date", "delivery_date")
    rets = tables["order_returns"].select("order_id", "return_date")
    return ships.join(orders, "order_id"), rets.join(orders, "order_id")


def event_order_audit(tables) -> DataFrame:
    """Shipment and return events dated before the events they must follow.
    Inner joins on order_id of stored rows; the same day is valid."""
    ship_orders, ret_orders = _order_events(tables)
    ships = tables["shipments"].select("order_id", "ship_date", "delivery_date")
    rets = tables["order_returns"].select("order_id", "return_date")
    ship_checks = _rule_counts(ship_orders, "shipments", {
        "ship_date < order_date": "ship_date < order_date",
        "delivery_date < order_date": "delivery_date < order_date"}, "check_name", "violations")
    ret_order = _rule_counts(ret_orders, "order_returns", {
        "return_date < order_date": "return_date < order_date"}, "check_name", "violations")
    ret_ship = _rule_counts(rets.join(ships, "order_id"), "order_returns", {
        "return_date < delivery_date": "return_date < delivery_date"}, "check_name", "violations")
    return _union([ship_checks, ret_order, ret_ship])


def _count_checks(df: DataFrame, table: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """(audit, table_name, check_name, violations) for each (audit, check,
    predicate), all counted in one aggregate over ``df``."""
    counts = [F.count_if(pred).alias(f"c{i}") for i, (_, _, pred) in enumerate(checks)]
    packed = F.array(*[F.struct(F.lit(audit).alias("audit"), F.lit(check).alias("check_name"),
                                F.col(f"c{i}").cast("bigint").alias("violations"))
                       for i, (audit, check, _) in enumerate(checks)])
    return (df.agg(*counts).select(F.inline(packed))
            .select("audit", F.lit(table).alias("table_name"), "check_name", "violations"))


def _order_event_checks(tables) -> DataFrame:
    """The event-order and status audits together: each join of shipments or
    returns to their orders is aggregated once for both audits."""
    ship_orders, ret_orders = _order_events(tables)
    status = F.col("order_status")
    ships = tables["shipments"].select("order_id", "delivery_date")
    rets = tables["order_returns"].select("order_id", "return_date")
    forbids = "order status forbids it"
    return _union([
        _count_checks(ship_orders, "shipments", [
            ("event_order_audit", "ship_date < order_date", F.col("ship_date") < F.col("order_date")),
            ("event_order_audit", "delivery_date < order_date", F.col("delivery_date") < F.col("order_date")),
            ("status_audit", forbids, ~status.isin(*SHIPMENT_STATUSES))]),
        _count_checks(ret_orders, "order_returns", [
            ("event_order_audit", "return_date < order_date", F.col("return_date") < F.col("order_date")),
            ("status_audit", forbids, status != F.lit("returned"))]),
        _count_checks(rets.join(ships, "order_id"), "order_returns", [
            ("event_order_audit", "return_date < delivery_date",
             F.col("return_date") < F.col("delivery_date"))]),
    ])


def promo_window_audit(tables) -> DataFrame:
    """Order lines that used a promotion outside its inclusive date window,
    for promo_id and for promo_id_2; repeated rows count each time.

    Both promotion columns are unpivoted in one pass and lines without a
    promotion (most of them) are dropped before any join."""
    columns = ("promo_id", "promo_id_2")
    used = (tables["order_items"]
            .select("order_id", F.inline(F.array(*[F.struct(F.lit(c).alias("promo_column"),
                                                              F.col(c).alias("promo"))
                                                     for c in columns])))
            .where(F.col("promo").isNotNull()))
    promos = tables["promotions"].select(F.col("promo_id").alias("promo"), "start_date", "end_date")
    counted = (used.join(tables["shop_orders"].select("order_id", "order_date"), "order_id")
               .join(promos, "promo")
               .groupBy("promo_column")
               .agg(F.count_if((F.col("order_date") < F.col("start_date"))
                               | (F.col("order_date") > F.col("end_date"))).alias("violations")))
    domain = tables["order_items"].sparkSession.createDataFrame([(c,) for c in columns], "promo_column string")
    return (domain.join(counted, "promo_column", "left")
            .select("promo_column", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")))


def status_audit(tables) -> DataFrame:
    """Shipments and returns whose order's stored status forbids them."""
    ship_orders, ret_orders = _order_events(tables)
    status = F.col("order_status")
    ships = (ship_orders.agg(F.count_if(~status.isin(*SHIPMENT_STATUSES)).alias("violations"))
             .select(F.lit("shipments").alias("table_name"), "violations"))
    rets = (ret_orders.agg(F.count_if(status != F.lit("returned")).alias("violations"))
            .select(F.lit("order_returns").alias("table_name"), "violations"))
    return ships.unionByName(rets)


def _row_rules() -> dict[str, list[tuple[str, str, str]]]:
    """The null, sign, domain and cross-field rules grouped by table as
    (audit, check, predicate)."""
    families = (("null_audit", {t: {c: f"`{c}` IS NULL" for c in cols} for t, cols in REQUIRED_COLUMNS.items()}),
                ("sign_audit", {t: {r: r for r in rules} for t, rules in SIGN_RULES.items()}),
                ("domain_audit", DOMAIN_RULES),
                ("cross_field_audit", CROSS_FIELD_RULES))
    per_table: dict[str, list[tuple[str, str, str]]] = {}
    for audit, rules_by_table in families:
        for t, rules in rules_by_table.items():
            per_table.setdefault(t, []).extend((audit, name, pred) for name, pred in rules.items())
    return per_table


def row_rule_audit(tables) -> DataFrame:
    """The null, sign, domain and cross-field audits as rows of (audit,
    table_name, check_name, violations), with every rule of a table in one
    aggregate: one scan per table for all four audits."""
    return _union([_table_pass(tables, t, rules, dimension_keys=False).drop("parent_table")
                   for t, rules in _row_rules().items()])


def quality_audit(tables) -> DataFrame:
    """Every audit as rows of (audit, table_name, check_name, violations).

    Each table's row rules and its references to dimension parents share one
    read of the table; the event-order and status audits share one join of
    shipments and of returns to their orders; key, large-parent and
    promotion-window audits add one pass each. Keys have a pass of their own,
    as every different key would carry the counts of all rules otherwise."""
    def shape(df, audit, table, check, count):
        return df.select(F.lit(audit).alias("audit"), F.col(table).alias("table_name"),
                         F.col(check).cast("string").alias("check_name"),
                         F.col(count).cast("bigint").alias("violations"))
    rules = _row_rules()
    tables_to_pass = list(dict.fromkeys([*rules, *_dimension_children()]))
    return _union([
        *[_table_pass(tables, t, rules.get(t, []), dimension_keys=True).drop("parent_table")
          for t in tables_to_pass],
        shape(primary_key_audit(tables), "primary_key_audit", "table_name", "key_column", "duplicates"),
        shape(composite_key_audit(tables), "composite_key_audit", "table_name", "key_columns", "duplicates"),
        shape(_large_parent_orphans(tables), "foreign_key_audit", "child_table", "child_column", "orphans"),
        _order_event_checks(tables),
        shape(promo_window_audit(tables).withColumn("table_name", F.lit("order_items")),
              "promo_window_audit", "table_name", "promo_column", "violations"),
    ])


# --- jobs -----------------------------------------------------------------

def _job(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(load_tables(spark, data_dir))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


null_audit_job = _job(null_audit)
sign_audit_job = _job(sign_audit)
domain_audit_job = _job(domain_audit)
cross_field_audit_job = _job(cross_field_audit)
numeric_profile_job = _job(numeric_profile)
primary_key_audit_job = _job(primary_key_audit)
composite_key_audit_job = _job(composite_key_audit)
foreign_key_audit_job = _job(foreign_key_audit)
date_coverage_job = _job(date_coverage)
missing_dates_job = _job(missing_dates)
event_order_audit_job = _job(event_order_audit)
promo_window_audit_job = _job(promo_window_audit)
status_audit_job = _job(status_audit)
quality_audit_job = _job(quality_audit)


def write_quality_audit(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Run every audit over the raw tables and write the result table."""
    result = quality_audit(load_tables(spark, data_dir))
    result.coalesce(1).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


# --- the same questions as DuckDB SQL, for tests --------------------------

def _sql_union(parts):
    return "\nUNION ALL\n".join(parts)


def _q(text: str) -> str:
    return text.replace("'", "''")


NULL_AUDIT_SQL = _sql_union(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM {t}"
    for t, cols in REQUIRED_COLUMNS.items() for c in cols)

SIGN_AUDIT_SQL = _sql_union(
    f"SELECT '{t}' AS table_name, '{r}' AS check_name, "
    f"CAST(count(*) FILTER (WHERE {r}) AS BIGINT) AS violations FROM {t}"
    for t, rules in SIGN_RULES.items() for r in rules)

DOMAIN_AUDIT_SQL = _sql_union(
    f"SELECT '{t}' AS table_name, '{_q(name)}' AS check_name, "
    f"CAST(count(*) FILTER (WHERE {pred}) AS BIGINT) AS violations FROM {t}"
    for t, rules in DOMAIN_RULES.items() for name, pred in rules.items())

CROSS_FIELD_AUDIT_SQL = _sql_union(
    f"SELECT '{t}' AS table_name, '{_q(name)}' AS check_name, "
    f"CAST(count(*) FILTER (WHERE {pred}) AS BIGINT) AS violations FROM {t}"
    for t, rules in CROSS_FIELD_RULES.items() for name, pred in rules.items())

NUMERIC_PROFILE_SQL = _sql_union(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value, "
    f"CAST(max({c}) AS DOUBLE) AS max_value, avg(CAST({c} AS DOUBLE)) AS mean_value FROM {t}"
    for t, cols in PROFILE_COLUMNS.items() for c in cols)

PRIMARY_KEY_AUDIT_SQL = _sql_union(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, CAST(count(*) AS BIGINT) AS total_rows, "
    f"CAST(count(DISTINCT {k}) AS BIGINT) AS distinct_keys, "
    f"CAST(count(*) - count(DISTINCT {k}) AS BIGINT) AS duplicates FROM {t}"
    for t, k in PRIMARY_KEYS.items())

COMPOSITE_KEY_AUDIT_SQL = _sql_union(
    f"SELECT '{t}' AS table_name, '{', '.join(ks)}' AS key_columns, CAST(count(*) AS BIGINT) AS total_rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT {', '.join(ks)} FROM {t} "
    f"WHERE {' AND '.join(k + ' IS NOT NULL' for k in ks)})) AS BIGINT) AS distinct_keys, "
    f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(ks)} FROM {t} "
    f"WHERE {' AND '.join(k + ' IS NOT NULL' for k in ks)})) AS BIGINT) AS duplicates FROM {t}"
    for t, ks in COMPOSITE_KEYS.items())

FOREIGN_KEY_AUDIT_SQL = _sql_union(
    f"SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table, "
    f"CAST(count(*) AS BIGINT) AS orphans FROM {c} ch "
    f"WHERE {'ch.' + cc + ' IS NOT NULL AND ' if opt else ''}"
    f"NOT EXISTS (SELECT 1 FROM {p} pa WHERE pa.{pc} = ch.{cc})"
    for c, cc, p, pc, opt in FOREIGN_KEYS)

DATE_COVERAGE_SQL = _sql_union(
    f"SELECT '{t}' AS table_name, min({lo}) AS first_date, max({hi}) AS last_date FROM {t}"
    for t, (lo, hi) in COVERAGE_DATES.items())

MISSING_DATES_SQL = _sql_union(
    f"SELECT '{t}' AS table_name, CAST(s.d AS DATE) AS missing_date FROM "
    f"(SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS d FROM {t}) s "
    f"WHERE NOT EXISTS (SELECT 1 FROM {t} x WHERE x.date = CAST(s.d AS DATE))"
    for t in DAILY_TABLES)

EVENT_ORDER_AUDIT_SQL = """
SELECT 'shipments' AS table_name, 'ship_date < order_date' AS check_name,
       CAST(count(*) FILTER (WHERE s.ship_date < o.order_date) AS BIGINT) AS violations
FROM shipments s JOIN shop_orders o ON s.order_id = o.order_id
UNION ALL
SELECT 'shipments', 'delivery_date < order_date',
       CAST(count(*) FILTER (WHERE s.delivery_date < o.order_date) AS BIGINT)
FROM shipments s JOIN shop_orders o ON s.order_id = o.order_id
UNION ALL
SELECT 'order_returns', 'return_date < order_date',
       CAST(count(*) FILTER (WHERE r.return_date < o.order_date) AS BIGINT)
FROM order_returns r JOIN shop_orders o ON r.order_id = o.order_id
UNION ALL
SELECT 'order_returns', 'return_date < delivery_date',
       CAST(count(*) FILTER (WHERE r.return_date < s.delivery_date) AS BIGINT)
FROM order_returns r JOIN shipments s ON r.order_id = s.order_id
"""

PROMO_WINDOW_AUDIT_SQL = _sql_union(
    f"SELECT '{c}' AS promo_column, CAST(count(*) FILTER (WHERE o.order_date < p.start_date "
    f"OR o.order_date > p.end_date) AS BIGINT) AS violations "
    f"FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id "
    f"JOIN promotions p ON i.{c} = p.promo_id"
    for c in ("promo_id", "promo_id_2"))

STATUS_AUDIT_SQL = """
SELECT 'shipments' AS table_name,
       CAST(count(*) FILTER (WHERE o.order_status NOT IN ('shipped', 'delivered', 'returned')) AS BIGINT)
         AS violations
FROM shipments s JOIN shop_orders o ON s.order_id = o.order_id
UNION ALL
SELECT 'order_returns', CAST(count(*) FILTER (WHERE o.order_status <> 'returned') AS BIGINT)
FROM order_returns r JOIN shop_orders o ON r.order_id = o.order_id
"""

QUALITY_AUDIT_SQL = _sql_union([
    f"SELECT 'null_audit' AS audit, table_name, column_name AS check_name, null_count AS violations "
    f"FROM ({NULL_AUDIT_SQL})",
    f"SELECT 'sign_audit', table_name, check_name, violations FROM ({SIGN_AUDIT_SQL})",
    f"SELECT 'domain_audit', table_name, check_name, violations FROM ({DOMAIN_AUDIT_SQL})",
    f"SELECT 'cross_field_audit', table_name, check_name, violations FROM ({CROSS_FIELD_AUDIT_SQL})",
    f"SELECT 'primary_key_audit', table_name, key_column, duplicates FROM ({PRIMARY_KEY_AUDIT_SQL})",
    f"SELECT 'composite_key_audit', table_name, key_columns, duplicates FROM ({COMPOSITE_KEY_AUDIT_SQL})",
    f"SELECT 'foreign_key_audit', child_table, child_column, orphans FROM ({FOREIGN_KEY_AUDIT_SQL})",
    f"SELECT 'event_order_audit', table_name, check_name, violations FROM ({EVENT_ORDER_AUDIT_SQL})",
    f"SELECT 'promo_window_audit', 'order_items', promo_column, violations FROM ({PROMO_WINDOW_AUDIT_SQL})",
    f"SELECT 'status_audit', table_name, 'order status forbids it', violations FROM ({STATUS_AUDIT_SQL})",
])
