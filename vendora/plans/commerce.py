"""Commerce analytics: sales profiles, promotion economics, returns,
inventory health, cohorts, category P&L, channel quality and the improvement
opportunities built on them.

Every function takes marts (see ``vendora.plans.marts``) or raw tables and
returns a small result; none collects to the driver.

Scale notes. Line-level questions join order lines only to the dimensions
they need (products, promotions); the line-to-order join, which shuffles the
largest table, is used only where the order's status or date matters.
Cohort and repeat-rate questions reduce orders to per-customer aggregates
(partial aggregation splits heavy customers) before any join. Rankings and
shares are computed on aggregated results whose size is bounded by the
number of groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendora.functions.columns import as_double, clean_text, dec, flag, is_value, pair_count, pct, pearson, safe_ratio
from vendora.functions.dates import WEEKDAY_NAMES, day_name, weekday
from vendora.operators.relational import int_domain, one_per_key, pick_extreme, pick_extreme_value
from vendora.plans.marts import (daily_funnel, daily_series, line_measures, order_cohorts, order_facts,
                                 orders_once, return_facts)
from vendora.plans.sqlparts import (DAILY, DAILY_FUNNEL, LINE_FACT, ORDER_COHORT, ORDER_FACT, ORDER_ONCE,
                                    RETURN_FACT, with_ctes)
from vendora.sources.tables import load_tables

REGIME_CUT = "2019-01-01"


# --- line sets ------------------------------------------------------------

def product_lines(t) -> DataFrame:
    """Every stored order line with product attributes, revenue and profit."""
    return line_measures(t["order_items"], t["products"])


def promo_lines(t) -> DataFrame:
    """Product lines with the promotion named by promo_id (type, channel),
    discount rate and promotion use."""
    promos = t["promotions"].select("promo_id", "promo_type", "promo_channel")
    return (product_lines(t).join(promos, "promo_id", "left")
            .withColumns({
                "discount_rate": safe_ratio("discount_amount", F.col("revenue") + F.col("discount_amount")),
                "promo_used": F.col("promo_id").isNotNull()}))


def status_lines(t) -> DataFrame:
    """Product lines with their order's normalised status and date."""
    orders = orders_once(t["shop_orders"]).select("order_id", "order_status", "order_date")
    return product_lines(t).join(orders, "order_id", "left")


# --- daily series profiles ------------------------------------------------

def annual_daily_average(daily: DataFrame) -> DataFrame:
    """Days and mean daily revenue and cost per calendar year."""
    return (daily.groupBy(F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("days"), F.avg(as_double("revenue")).alias("avg_revenue"),
                 F.avg(as_double("cogs")).alias("avg_cogs")))


def regime_shift(daily: DataFrame, cut: str = REGIME_CUT) -> DataFrame:
    """Mean daily revenue before and from ``cut`` and the percentage drop."""
    before = F.col("date") < F.to_date(F.lit(cut))
    return (daily.agg(F.avg(F.when(before, as_double("revenue"))).alias("pre_avg_revenue"),
                      F.avg(F.when(~before, as_double("revenue"))).alias("post_avg_revenue"))
            .withColumn("drop_pct", F.lit(100.0) * (F.lit(1.0) - safe_ratio("post_avg_revenue",
                                                                              "pre_avg_revenue"))))


def monthly_profile(daily: DataFrame, since: str = REGIME_CUT) -> DataFrame:
    """Mean daily revenue and cost for months 1 to 12 since ``since``; a month
    without days has 0 days and null means."""
    spark = daily.sparkSession
    per_month = (daily.where(F.col("date") >= F.to_date(F.lit(since)))
                 .groupBy(F.month("date").alias("month"))
                 .agg(F.count(F.lit(1)).alias("days"), F.avg(as_double("revenue")).alias("avg_revenue"),
                      F.avg(as_double("cogs")).alias("avg_cogs")))
    return (int_domain(spark, "month", range(1, 13)).join(per_month, "month", "left")
            .select("month", F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
                    "avg_revenue", "avg_cogs"))


def weekday_profile(daily: DataFrame, since: str = REGIME_CUT) -> DataFrame:
    """Mean daily revenue and cost for Monday (0) to Sunday (6) since ``since``."""
    spark = daily.sparkSession
    names = spark.createDataFrame(list(enumerate(WEEKDAY_NAMES)), "weekday int, day_name string")
    per_day = (daily.where(F.col("date") >= F.to_date(F.lit(since)))
               .groupBy(weekday("date").alias("weekday"))
               .agg(F.count(F.lit(1)).alias("days"), F.avg(as_double("revenue")).alias("avg_revenue"),
                    F.avg(as_double("cogs")).alias("avg_cogs")))
    return (names.join(per_day, "weekday", "left")
            .select("weekday", "day_name", F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
                    "avg_revenue", "avg_cogs"))


def peak_and_trough(monthly: DataFrame, weekdays: DataFrame) -> DataFrame:
    """Best and worst month and weekday by mean daily revenue; ties go to the
    earlier month or weekday."""
    def pick(df, measure, label, order, highest):
        return df.agg(pick_extreme(label, "avg_revenue", order, highest).alias("label"),
                      pick_extreme_value("avg_revenue", highest).alias("value")) \
                 .select(F.lit(measure).alias("measure"), "label", "value")
    month_label = F.col("month").cast("string")
    return (pick(monthly, "peak_month", month_label, "month", True)
            .unionByName(pick(monthly, "trough_month", month_label, "month", False))
            .unionByName(pick(weekdays, "weekday_best", F.col("day_name"), "weekday", True))
            .unionByName(pick(weekdays, "weekday_worst", F.col("day_name"), "weekday", False)))


def indexed_monthly_flow(funnel: DataFrame) -> DataFrame:
    """Monthly revenue, orders and sessions for every month from the first to
    the last date, each indexed so the first month is 100."""
    per_month = (funnel.groupBy(F.last_day("date").alias("month_end"))
                 .agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"),
                      F.sum("sessions").alias("sessions")))
    bounds = funnel.agg(F.trunc(F.min("date"), "month").alias("lo"), F.trunc(F.max("date"), "month").alias("hi"))
    months = (bounds.where(F.col("lo").isNotNull())
              .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
              .select(F.last_day("m").alias("month_end")))
    flow = (months.join(per_month, "month_end", "left")
            .select("month_end", dec(F.coalesce("revenue", F.lit(0))).alias("revenue"),
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions")))
    first = (flow.agg(F.min_by(F.struct("revenue", "orders", "sessions"), "month_end").alias("f"))
             .select(F.col("f.revenue").alias("r0"), F.col("f.orders").alias("o0"), F.col("f.sessions").alias("s0")))
    return (flow.crossJoin(F.broadcast(first))
            .select("month_end", "revenue", "orders", "sessions",
                    pct("revenue", "r0").alias("revenue_index"),
                    pct("orders", "o0").alias("orders_index"),
                    pct("sessions", "s0").alias("sessions_index")))


FUNNEL_MEASURES = ("revenue", "orders", "sessions", "unique_visitors", "conversion_proxy", "aov")


def revenue_correlations(funnel: DataFrame) -> DataFrame:
    """Pearson correlation of daily revenue with each funnel measure over the
    days where both are present."""
    aggs = []
    for i, m in enumerate(FUNNEL_MEASURES):
        aggs += [pair_count("revenue", m).alias(f"n{i}"), pearson("revenue", m).alias(f"c{i}")]
    packed = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"n{i}").cast("bigint").alias("pairs"),
                                F.col(f"c{i}").alias("correlation"))
                       for i, m in enumerate(FUNNEL_MEASURES)])
    return funnel.agg(*aggs).select(F.inline(packed))


# --- promotions -----------------------------------------------------------

def line_cells(lines: DataFrame) -> DataFrame:
    """Order lines reduced to additive measures per (category, promo_type,
    promo_used) cell: line count, revenue, gross profit, units, and the sum
    and count of non-null discount rates.

    The cell keys come from the product and promotion dimensions, so there
    are at most a few dozen cells however many lines there are, and Spark
    reduces them map-side before the only (tiny) shuffle. Questions about
    categories, promotion types and promotion use roll these cells up, so one
    scan of the lines serves all of them.
    """
    return (lines.groupBy("category", "promo_type", "promo_used")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"),
                 F.sum("gross_profit").alias("gross_profit"), F.sum("quantity").alias("units"),
                 F.sum("discount_rate").alias("discount_rate_sum"),
                 F.count("discount_rate").alias("discount_rates")))


def _line_economics(cells: DataFrame, key: str) -> DataFrame:
    """Lines, revenue, gross profit, mean discount rate and margin per
    non-null ``key``, rolled up from line cells."""
    return (cells.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.sum("lines").cast("bigint").alias("lines"), dec(F.sum("revenue")).alias("revenue"),
                 dec(F.sum("gross_profit")).alias("gross_profit"),
                 safe_ratio(F.sum("discount_rate_sum"), F.sum("discount_rates")).alias("mean_discount_rate"))
            .withColumn("margin", safe_ratio("gross_profit", "revenue")))


def promo_usage_summary(cells: DataFrame) -> DataFrame:
    """Line economics for promoted versus unpromoted lines (from line cells):
    always two rows, with 0 lines where there are none."""
    used = cells.sparkSession.createDataFrame([(True,), (False,)], "promo_used boolean")
    return (used.join(_line_economics(cells, "promo_used"), "promo_used", "left")
            .withColumn("lines", F.coalesce("lines", F.lit(0).cast("bigint"))))


def promo_type_economics(cells: DataFrame) -> DataFrame:
    """Line economics by promotion type, promoted lines with a known
    promotion (from line cells)."""
    return _line_economics(cells, "promo_type")


def promo_channel_ranking(lines: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` promotion channels by line revenue (ties by channel name)."""
    per_channel = (lines.where(F.col("promo_channel").isNotNull()).groupBy("promo_channel")
                   .agg(F.count(F.lit(1)).alias("lines"), dec(F.sum("revenue")).alias("revenue"),
                        dec(F.sum("gross_profit")).alias("gross_profit"))
                   .withColumn("margin", safe_ratio("gross_profit", "revenue")))
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc_nulls_last(), "promo_channel"))
    return (per_channel.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("rank", "promo_channel", "lines", "revenue", "gross_profit", "margin"))


def promo_profit_drag(cells: DataFrame, promo_type: str = "fixed") -> DataFrame:
    """Absolute whole-history gross profit of lines under one promotion type
    (from line cells); null when no line has that type."""
    return (cells.where(F.col("promo_type") == F.lit(promo_type))
            .agg(dec(F.sum("gross_profit")).alias("signed_gp"))
            .select(F.lit(promo_type).alias("promo_type"), "signed_gp",
                    dec(F.abs("signed_gp")).alias("value")))


# --- orders, payments and channels ----------------------------------------

def order_cells(orders: DataFrame) -> DataFrame:
    """The order mart reduced to additive measures per (payment method, order
    source, cancelled) cell: orders and summed order revenue.

    The keys are short categorical domains, so there are a few dozen cells
    however many orders there are and Spark reduces them map-side. The
    cancellation, channel and revenue-at-risk questions roll these cells up,
    so one read of the order mart serves all of them.
    """
    return (orders.groupBy("payment_method", "order_source", "cancelled")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_revenue").alias("revenue")))


def _cancelled_orders() -> Column:
    return F.sum(F.when(F.col("cancelled"), F.col("orders")).otherwise(0))


def cancel_rate_by_payment(cells: DataFrame) -> DataFrame:
    """Orders and cancellation percentage per payment method (order cells)."""
    return (cells.where(F.col("payment_method").isNotNull()).groupBy("payment_method")
            .agg(F.sum("orders").cast("bigint").alias("orders"), _cancelled_orders().alias("cancelled"))
            .select("payment_method", "orders", pct("cancelled", "orders").alias("cancel_pct")))


def revenue_at_risk(cells: DataFrame, method: str = "cod", benchmark: str = "credit_card") -> DataFrame:
    """Revenue lost to ``method``'s cancellation rate in excess of
    ``benchmark``'s: gap x method orders x mean revenue of its cancelled
    orders (order cells)."""
    m = is_value("payment_method", method)
    b = is_value("payment_method", benchmark)
    c = F.col("cancelled")
    n = F.col("orders")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0))
    agg = cells.agg(total(m).alias("m_orders"), total(m & c).alias("m_cancel"),
                    total(b).alias("b_orders"), total(b & c).alias("b_cancel"),
                    safe_ratio(F.sum(F.when(m & c, F.col("revenue"))), F.sum(F.when(m & c, n))).alias("mcr"))
    rate_m = F.coalesce(safe_ratio("m_cancel", "m_orders"), F.lit(0.0))
    rate_b = F.coalesce(safe_ratio("b_cancel", "b_orders"), F.lit(0.0))
    return (agg.select(rate_m.alias("method_cancel_rate"), rate_b.alias("benchmark_cancel_rate"),
                       F.greatest(rate_m - rate_b, F.lit(0.0)).alias("rate_gap"),
                       F.col("m_orders").cast("bigint").alias("method_orders"),
                       F.coalesce("mcr", F.lit(0.0)).alias("mean_cancelled_revenue"))
            .withColumn("value", F.col("rate_gap") * F.col("method_orders") * F.col("mean_cancelled_revenue")))


def channel_device_quality(shop_orders: DataFrame, payments: DataFrame, min_orders: int = 500) -> DataFrame:
    """Orders, cancellation, mean payment and in-cell repeat rate per
    (order source, device), cells with at least ``min_orders`` orders."""
    orders = (orders_once(shop_orders)
              .where(F.col("order_source").isNotNull() & F.col("device_type").isNotNull())
              .select("order_id", "customer_id", "order_source", "device_type", "order_status"))
    pay = one_per_key(payments.select("order_id", "payment_value"), ["order_id"])
    base = orders.join(pay, "order_id", "left")
    cell = ["order_source", "device_type"]
    cells = (base.groupBy(*cell)
             .agg(F.count(F.lit(1)).alias("orders"),
                  (F.lit(100.0) * F.avg(flag(F.col("order_status") == "cancelled").cast("double"))).alias("cancel_pct"),
                  F.avg(as_double("payment_value")).alias("mean_payment"))
             .where(F.col("orders") >= min_orders))
    repeat = (base.where(F.col("customer_id").isNotNull())
              .groupBy(*cell, "customer_id").agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*cell)
              .agg((F.lit(100.0) * F.avg((F.col("n") > 1).cast("double"))).alias("repeat_pct")))
    return (cells.join(repeat, cell, "left")
            .select(*cell, "orders", "cancel_pct", "mean_payment", "repeat_pct",
                    F.concat("order_source", F.lit(" / "), "device_type").alias("label")))


def channel_quality(cells: DataFrame, min_orders: int = 2000) -> DataFrame:
    """Orders, mean order revenue and cancellation per order source with at
    least ``min_orders`` orders (order cells)."""
    return (cells.where(F.col("order_source").isNotNull()).groupBy("order_source")
            .agg(F.sum("orders").cast("bigint").alias("orders"), F.sum("revenue").alias("revenue"),
                 _cancelled_orders().alias("cancelled"))
            .where(F.col("orders") >= min_orders)
            .select("order_source", "orders", safe_ratio("revenue", "orders").alias("aov"),
                    pct("cancelled", "orders").alias("cancel_pct")))


def channel_extremes(quality: DataFrame) -> DataFrame:
    """Sources with the best revenue per order and the lowest and highest
    cancellation; ties go to the source name."""
    def pick(measure, value, highest):
        return (quality.agg(pick_extreme("order_source", value, "order_source", highest).alias("order_source"),
                            pick_extreme_value(value, highest).alias("value"))
                .select(F.lit(measure).alias("measure"), "order_source", "value"))
    return (pick("best_aov", "aov", True).unionByName(pick("best_cancel", "cancel_pct", False))
            .unionByName(pick("worst_cancel", "cancel_pct", True))
            .where(F.col("order_source").isNotNull()))


def basket_metrics(order_items: DataFrame) -> DataFrame:
    """Mean revenue and units per order over orders that have lines."""
    return (order_items.agg(F.count_distinct("order_id").alias("orders"),
                            dec(F.sum(F.col("unit_price") * F.col("quantity"))).alias("revenue"),
                            F.sum("quantity").cast("bigint").alias("units"))
            .withColumns({"aov": safe_ratio("revenue", "orders"),
                          "units_per_order": safe_ratio("units", "orders")}))


def order_outcome_rates(shop_orders: DataFrame, order_returns: DataFrame) -> DataFrame:
    """Returned orders over delivered orders and cancelled over all orders."""
    orders = orders_once(shop_orders).agg(
        F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
        F.count_if(F.col("order_status") == "cancelled").alias("cancelled_orders"),
        F.count(F.lit(1)).alias("all_orders"))
    returned = order_returns.agg(F.count_distinct("order_id").alias("returned_orders"))
    return (returned.crossJoin(orders)
            .select("returned_orders", "delivered_orders",
                    pct("returned_orders", "delivered_orders").alias("return_rate_order_pct"),
                    "cancelled_orders", "all_orders",
                    pct("cancelled_orders", "all_orders").alias("cancel_rate_pct")))


# --- returns and inventory ------------------------------------------------

def return_reason_mix(returns: DataFrame) -> DataFrame:
    """Share of return rows per normalised reason; shares sum to 100."""
    counts = (returns.where(F.col("return_reason").isNotNull()).groupBy("return_reason")
              .agg(F.count(F.lit(1)).alias("return_rows")))
    return counts.withColumn("pct", pct("return_rows", F.sum("return_rows").over(Window.partitionBy())))


def return_rate_by_group(lines: DataFrame, returns: DataFrame, dims=("size", "category")) -> DataFrame:
    """Return rows per hundred order lines by product size and by category;
    null, not 0, when either count is missing."""
    frames = []
    for d in dims:
        ln = (lines.where(F.col(d).isNotNull()).groupBy(F.col(d).alias("group_value"))
              .agg(F.count(F.lit(1)).alias("line_rows")))
        rt = (returns.where(F.col(d).isNotNull()).groupBy(F.col(d).alias("group_value"))
              .agg(F.count(F.lit(1)).alias("return_rows")))
        frames.append(ln.join(rt, "group_value", "full")
                      .select(F.lit(d).alias("dimension"), "group_value", "line_rows", "return_rows",
                              pct("return_rows", "line_rows").alias("return_rate_pct")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def refund_share(returns: DataFrame) -> DataFrame:
    """Each category's percentage of all refunded value (the total includes
    returns without a category)."""
    total = returns.agg(F.sum("refund_amount").alias("total"))
    per_cat = (returns.where(F.col("category").isNotNull()).groupBy("category")
               .agg(dec(F.sum("refund_amount")).alias("refund_total")))
    return (per_cat.crossJoin(F.broadcast(total))
            .select("category", "refund_total", pct("refund_total", "total").alias("refund_share_pct")))


def refund_savings(returns: DataFrame, category: str = "Streetwear", reason: str = "wrong_size",
                   share: float = 0.10) -> DataFrame:
    """A share of the refunds for one category and reason, as savings."""
    match = is_value("category", category) & is_value("return_reason", reason)
    return (returns.agg(dec(F.coalesce(F.sum(F.when(match, F.col("refund_amount"))), F.lit(0))).alias("refunds"))
            .withColumn("value", F.lit(float(share)) * as_double("refunds")))


def inventory_health(inventory: DataFrame) -> DataFrame:
    """Stockout and overstock frequency, days of supply and fill rate per
    category, one snapshot per (date, product)."""
    return (one_per_key(inventory, ["snapshot_date", "product_id"])
            .where(F.col("category").isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.avg(as_double("stockout_flag")).alias("stockout_rate"),
                 F.avg(as_double("overstock_flag")).alias("overstock_rate"),
                 F.avg(as_double("days_of_supply")).alias("mean_days_of_supply"),
                 F.avg(as_double("fill_rate")).alias("mean_fill_rate")))


def category_portfolio(cells: DataFrame, returns: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per category: revenue, profit, lines, revenue share, margin, return
    rate and stock health. Line measures are rolled up from line cells."""
    per_cat = (cells.where(F.col("category").isNotNull()).groupBy("category")
               .agg(dec(F.sum("revenue")).alias("revenue"), dec(F.sum("gross_profit")).alias("gross_profit"),
                    F.sum("lines").cast("bigint").alias("lines")))
    rets = (returns.where(F.col("category").isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("return_rows")))
    share = safe_ratio("revenue", F.sum("revenue").over(Window.partitionBy()))
    return (per_cat.join(rets, "category", "left")
            .join(inventory_health(inventory), "category", "left")
            .select("category", "revenue", "gross_profit", "lines", share.alias("revenue_share"),
                    safe_ratio("gross_profit", "revenue").alias("margin"),
                    safe_ratio(F.coalesce("return_rows", F.lit(0)), "lines").alias("return_rate"),
                    "stockout_rate", "overstock_rate", "mean_days_of_supply", "mean_fill_rate"))


# --- cohorts and customers ------------------------------------------------

def new_vs_repeat(cohorts: DataFrame) -> DataFrame:
    """Orders per year in the customer's first calendar month (new) and later
    (repeat)."""
    first_month = F.col("months_offset") == 0
    return (cohorts.groupBy("order_year")
            .agg(F.count_if(first_month).alias("new_orders"), F.count_if(~first_month).alias("repeat_orders"))
            .withColumn("total_orders", F.col("new_orders") + F.col("repeat_orders"))
            .withColumns({"new_pct": pct("new_orders", "total_orders"),
                          "repeat_pct": pct("repeat_orders", "total_orders")}))


def cohort_retention(cohorts: DataFrame, offsets=(1, 3, 6, 12), first_year: int = 2013,
                     last_year: int = 2021) -> DataFrame:
    """Percentage of each yearly cohort ordering in exactly month m after
    its first order month; 0 when none."""
    spark = cohorts.sparkSession
    c = cohorts.where(F.col("cohort_year").between(first_year, last_year))
    sizes = (c.select("cohort_year", "customer_id").distinct()
             .groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_size")))
    retained = (c.where(F.col("months_offset").isin(*offsets))
                .select("cohort_year", "months_offset", "customer_id").distinct()
                .groupBy("cohort_year", "months_offset").agg(F.count(F.lit(1)).alias("retained")))
    grid = sizes.crossJoin(F.broadcast(int_domain(spark, "months_offset", offsets)))
    return (grid.join(retained, ["cohort_year", "months_offset"], "left")
            .select("cohort_year", "months_offset", "cohort_size",
                    F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"))
            .withColumn("retention_pct", F.coalesce(pct("retained", "cohort_size"), F.lit(0.0))))


def mean_retention(retention: DataFrame) -> DataFrame:
    """Unweighted mean over cohorts of the retention percentage rounded to 1
    decimal (halves to even), per month offset."""
    return (retention.groupBy("months_offset")
            .agg(F.count(F.lit(1)).alias("cohorts"),
                 F.avg(F.bround("retention_pct", 1)).alias("mean_retention_pct")))


def lapsed_customers(shop_orders: DataFrame, lo: int = 60, hi: int = 90) -> DataFrame:
    """Customers whose last order is ``lo`` to ``hi`` days before the latest
    order in the data."""
    reference = shop_orders.agg(F.max("order_date").alias("reference_date"))
    last = (shop_orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.max("order_date").alias("last_order")))
    gap = F.datediff("reference_date", "last_order")
    stats = (last.crossJoin(F.broadcast(reference))
             .agg(F.count_if(gap.between(lo, hi)).alias("lapsed_customers"),
                  F.count(F.lit(1)).alias("customers")))
    return reference.crossJoin(stats).select("reference_date", "lapsed_customers", "customers")


def repeat_purchase_rate(shop_orders: DataFrame) -> DataFrame:
    """Share of ordering customers with more than one distinct order."""
    per_customer = (one_per_key(shop_orders.select("order_id", "customer_id"), ["order_id"])
                    .where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_customer.agg(F.count(F.lit(1)).alias("customers"),
                             F.count_if(F.col("n") > 1).alias("repeat_customers"))
            .withColumn("repeat_purchase_rate_pct", pct("repeat_customers", "customers")))


# --- profit ---------------------------------------------------------------

def category_pnl(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Per-category profit after cost, discounts and all refunds, on lines of
    orders not cancelled (a null status is not cancelled)."""
    kept = lines.where(~is_value("order_status", "cancelled") & F.col("category").isNotNull())
    sums = (kept.groupBy("category")
            .agg(dec(F.sum("revenue")).alias("revenue"),
                 dec(F.sum(F.col("cogs") * F.col("quantity"))).alias("total_cogs"),
                 dec(F.sum("discount_amount")).alias("total_discounts")))
    refunds = (returns.where(F.col("category").isNotNull()).groupBy("category")
               .agg(F.sum("refund_amount").alias("refunds")))
    net = F.col("revenue") - F.col("total_cogs") - F.col("total_discounts") - F.col("total_refunds")
    return (sums.join(refunds, "category", "left")
            .withColumn("total_refunds", dec(F.coalesce("refunds", F.lit(0))))
            .select("category", "revenue", "total_cogs", "total_discounts", "total_refunds",
                    dec(net).alias("net_profit"))
            .withColumn("margin_pct", pct("net_profit", "revenue")))


def margin_waterfall(pnl: DataFrame) -> DataFrame:
    """Five signed profit steps per category with the running level; the
    level after refunds equals net profit."""
    r, c, d, f, n = (F.col(x) for x in ("revenue", "total_cogs", "total_discounts", "total_refunds", "net_profit"))
    steps = [(1, "revenue", r, r), (2, "cogs", -c, r - c), (3, "discounts", -d, r - c - d),
             (4, "refunds", -f, r - c - d - f), (5, "net_profit", n, n)]
    packed = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(name).alias("step_name"),
                                dec(amount).alias("amount"), dec(level).alias("level"))
                       for i, name, amount, level in steps])
    return pnl.select("category", F.inline(packed))


INITIATIVE_TEXT = {
    "cod_cancellations": ("cod_revenue_at_risk_vnd",
                          "Cash-on-delivery orders cancel more often than card orders; closing the gap recovers revenue."),
    "fixed_promotions": ("fixed_promo_gp_vnd",
                         "Fixed-amount promotions move whole-history gross profit by this much; rework or retire them."),
    "streetwear_sizing": ("streetwear_wrong_size_10pct_savings_vnd",
                          "Better size guidance could avoid a tenth of Streetwear wrong-size refunds."),
}


def opportunity_ranking(at_risk: DataFrame, drag: DataFrame, savings: DataFrame) -> DataFrame:
    """The three improvement initiatives ranked by estimated value."""
    def row(df, name):
        kpi, why = INITIATIVE_TEXT[name]
        return df.select(F.lit(name).alias("initiative"), as_double("value").alias("value"),
                         F.lit(kpi).alias("kpi"), F.lit(why).alias("rationale"))
    out = row(at_risk, "cod_cancellations").unionByName(row(drag, "fixed_promotions")) \
        .unionByName(row(savings, "streetwear_sizing"))
    rank = F.row_number().over(Window.orderBy(F.col("value").desc_nulls_last(), "initiative"))
    return out.select(rank.cast("int").alias("rank"), "initiative", "value", "kpi", "rationale")


# --- jobs -----------------------------------------------------------------

def _daily(spark, data_dir):
    return daily_series(load_tables(spark, data_dir)["daily_revenue"])


def _funnel(spark, data_dir):
    t = load_tables(spark, data_dir)
    return daily_funnel(t["daily_revenue"], t["web_traffic"], t["shop_orders"])


def _order_mart(t):
    return order_facts(t["shop_orders"], t["order_items"], t["products"], t["order_returns"])


def _returns(t):
    return return_facts(t["order_returns"], t["products"])


def annual_daily_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_daily_average(_daily(spark, data_dir))


def regime_shift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return regime_shift(_daily(spark, data_dir))


def monthly_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_profile(_daily(spark, data_dir))


def weekday_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_profile(_daily(spark, data_dir))


def peak_and_trough_job(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = _daily(spark, data_dir)
    return peak_and_trough(monthly_profile(daily), weekday_profile(daily))


def indexed_monthly_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return indexed_monthly_flow(_funnel(spark, data_dir))


def revenue_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_correlations(_funnel(spark, data_dir))


def promo_usage_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return promo_usage_summary(line_cells(promo_lines(load_tables(spark, data_dir))))


def promo_type_economics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return promo_type_economics(line_cells(promo_lines(load_tables(spark, data_dir))))


def promo_channel_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return promo_channel_ranking(promo_lines(load_tables(spark, data_dir)))


def promo_profit_drag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return promo_profit_drag(line_cells(promo_lines(load_tables(spark, data_dir))))


def cancel_rate_by_payment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancel_rate_by_payment(order_cells(_order_mart(load_tables(spark, data_dir))))


def revenue_at_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_at_risk(order_cells(_order_mart(load_tables(spark, data_dir))))


def channel_device_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return channel_device_quality(t["shop_orders"], t["payments"])


def channel_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_quality(order_cells(_order_mart(load_tables(spark, data_dir))))


def channel_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_extremes(channel_quality(order_cells(_order_mart(load_tables(spark, data_dir)))))


def basket_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_metrics(load_tables(spark, data_dir)["order_items"])


def order_outcome_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return order_outcome_rates(t["shop_orders"], t["order_returns"])


def return_reason_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_reason_mix(_returns(load_tables(spark, data_dir)))


def return_rate_by_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return return_rate_by_group(product_lines(t), _returns(t))


def refund_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refund_share(_returns(load_tables(spark, data_dir)))


def refund_savings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refund_savings(_returns(load_tables(spark, data_dir)))


def inventory_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_health(load_tables(spark, data_dir)["inventory"])


def category_portfolio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return category_portfolio(line_cells(promo_lines(t)), _returns(t), t["inventory"])


def new_vs_repeat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_vs_repeat(order_cohorts(load_tables(spark, data_dir)["shop_orders"]))


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(order_cohorts(load_tables(spark, data_dir)["shop_orders"]))


def mean_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_retention(cohort_retention(order_cohorts(load_tables(spark, data_dir)["shop_orders"])))


def lapsed_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lapsed_customers(load_tables(spark, data_dir)["shop_orders"])


def repeat_purchase_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_purchase_rate(load_tables(spark, data_dir)["shop_orders"])


def category_pnl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return category_pnl(status_lines(t), _returns(t))


def margin_waterfall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return margin_waterfall(category_pnl(status_lines(t), _returns(t)))


def opportunity_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return opportunity_ranking(revenue_at_risk(order_cells(_order_mart(t))), promo_profit_drag(line_cells(promo_lines(t))),
                               refund_savings(_returns(t)))


# --- the same questions as DuckDB SQL, for tests --------------------------

ANNUAL_DAILY_AVERAGE_SQL = with_ctes(DAILY, body="""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS days,
       avg(CAST(revenue AS DOUBLE)) AS avg_revenue, avg(CAST(cogs AS DOUBLE)) AS avg_cogs
FROM daily GROUP BY year(date)""")

REGIME_SHIFT_SQL = with_ctes(DAILY, body="""
, a AS (SELECT avg(CAST(revenue AS DOUBLE)) FILTER (WHERE date < DATE '2019-01-01') AS pre_avg_revenue,
               avg(CAST(revenue AS DOUBLE)) FILTER (WHERE date >= DATE '2019-01-01') AS post_avg_revenue
        FROM daily)
SELECT pre_avg_revenue, post_avg_revenue,
       100.0 * (1.0 - post_avg_revenue / NULLIF(pre_avg_revenue, 0)) AS drop_pct FROM a""")

_MONTHLY = """monthly AS (
  SELECT m.month, CAST(COALESCE(x.days, 0) AS BIGINT) AS days, x.avg_revenue, x.avg_cogs
  FROM (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m
  LEFT JOIN (SELECT month(date) AS month, count(*) AS days, avg(CAST(revenue AS DOUBLE)) AS avg_revenue,
                    avg(CAST(cogs AS DOUBLE)) AS avg_cogs
             FROM daily WHERE date >= DATE '2019-01-01' GROUP BY month(date)) x ON m.month = x.month)"""

_WEEKDAY = """weekdays AS (
  SELECT w.weekday, w.day_name, CAST(COALESCE(x.days, 0) AS BIGINT) AS days, x.avg_revenue, x.avg_cogs
  FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'),
               (5, 'Saturday'), (6, 'Sunday')) w(weekday, day_name)
  LEFT JOIN (SELECT isodow(date) - 1 AS weekday, count(*) AS days, avg(CAST(revenue AS DOUBLE)) AS avg_revenue,
                    avg(CAST(cogs AS DOUBLE)) AS avg_cogs
             FROM daily WHERE date >= DATE '2019-01-01' GROUP BY isodow(date)) x ON w.weekday = x.weekday)"""

MONTHLY_PROFILE_SQL = with_ctes(DAILY, _MONTHLY, body="SELECT * FROM monthly")
WEEKDAY_PROFILE_SQL = with_ctes(DAILY, _WEEKDAY,
                                body="SELECT CAST(weekday AS INTEGER) AS weekday, day_name, days, avg_revenue, "
                                     "avg_cogs FROM weekdays")

PEAK_AND_TROUGH_SQL = with_ctes(DAILY, _MONTHLY, _WEEKDAY, body="""
SELECT * FROM (SELECT 'peak_month' AS measure, CAST(month AS VARCHAR) AS label, avg_revenue AS value FROM monthly
               WHERE avg_revenue IS NOT NULL ORDER BY avg_revenue DESC, month LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'trough_month', CAST(month AS VARCHAR), avg_revenue FROM monthly
               WHERE avg_revenue IS NOT NULL ORDER BY avg_revenue ASC, month LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'weekday_best', day_name, avg_revenue FROM weekdays
               WHERE avg_revenue IS NOT NULL ORDER BY avg_revenue DESC, weekday LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'weekday_worst', day_name, avg_revenue FROM weekdays
               WHERE avg_revenue IS NOT NULL ORDER BY avg_revenue ASC, weekday LIMIT 1)""")

INDEXED_MONTHLY_FLOW_SQL = with_ctes(ORDER_ONCE, DAILY, DAILY_FUNNEL, body="""
, months AS (
  SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)),
                                      INTERVAL 1 MONTH)) AS m FROM daily_funnel)),
per_month AS (
  SELECT last_day(date) AS month_end, sum(revenue) AS revenue, sum(orders) AS orders,
         sum(sessions) AS sessions
  FROM daily_funnel GROUP BY last_day(date)),
flow AS (
  SELECT m.month_end, CAST(COALESCE(p.revenue, 0) AS DECIMAL(38,2)) AS revenue,
         CAST(COALESCE(p.orders, 0) AS BIGINT) AS orders, CAST(COALESCE(p.sessions, 0) AS BIGINT) AS sessions
  FROM months m LEFT JOIN per_month p ON m.month_end = p.month_end),
f AS (SELECT * FROM flow ORDER BY month_end LIMIT 1)
SELECT flow.month_end, flow.revenue, flow.orders, flow.sessions,
       100.0 * CAST(flow.revenue AS DOUBLE) / NULLIF(CAST(f.revenue AS DOUBLE), 0) AS revenue_index,
       100.0 * CAST(flow.orders AS DOUBLE) / NULLIF(CAST(f.orders AS DOUBLE), 0) AS orders_index,
       100.0 * CAST(flow.sessions AS DOUBLE) / NULLIF(CAST(f.sessions AS DOUBLE), 0) AS sessions_index
FROM flow CROSS JOIN f""")

REVENUE_CORRELATIONS_SQL = with_ctes(ORDER_ONCE, DAILY, DAILY_FUNNEL, body="\n".join([""] + [
    ("UNION ALL\n" if i else "")
    + f"SELECT '{m}' AS measure, CAST(regr_count(CAST({m} AS DOUBLE), CAST(revenue AS DOUBLE)) AS BIGINT) AS pairs, "
      f"regr_sxy(CAST({m} AS DOUBLE), CAST(revenue AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST({m} AS DOUBLE), "
      f"CAST(revenue AS DOUBLE)) * regr_syy(CAST({m} AS DOUBLE), CAST(revenue AS DOUBLE))), 0) AS correlation "
      f"FROM daily_funnel"
    for i, m in enumerate(FUNNEL_MEASURES)]))

_ECON = """CAST(count(*) AS BIGINT) AS lines, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit, avg(discount_rate) AS mean_discount_rate,
       CAST(sum(gross_profit) AS DOUBLE) / NULLIF(CAST(sum(revenue) AS DOUBLE), 0) AS margin"""

PROMO_USAGE_SUMMARY_SQL = with_ctes(ORDER_ONCE, LINE_FACT, body=f"""
SELECT * REPLACE (COALESCE(lines, 0) AS lines)
FROM (VALUES (true), (false)) u(promo_used)
LEFT JOIN (SELECT promo_used, {_ECON} FROM line_fact GROUP BY promo_used) e USING (promo_used)""")

PROMO_TYPE_ECONOMICS_SQL = with_ctes(ORDER_ONCE, LINE_FACT, body=f"""
SELECT promo_type, {_ECON} FROM line_fact WHERE promo_type IS NOT NULL GROUP BY promo_type""")

PROMO_CHANNEL_RANKING_SQL = with_ctes(ORDER_ONCE, LINE_FACT, body="""
, c AS (SELECT promo_channel, CAST(count(*) AS BIGINT) AS lines, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
               CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit
        FROM line_fact WHERE promo_channel IS NOT NULL GROUP BY promo_channel),
r AS (SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, promo_channel) AS INTEGER) AS rank, *
      FROM c)
SELECT rank, promo_channel, lines, revenue, gross_profit,
       CAST(gross_profit AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) AS margin
FROM r WHERE rank <= 5""")

PROMO_PROFIT_DRAG_SQL = with_ctes(ORDER_ONCE, LINE_FACT, body="""
SELECT 'fixed' AS promo_type, CAST(sum(gross_profit) AS DECIMAL(38,2)) AS signed_gp,
       CAST(abs(sum(gross_profit)) AS DECIMAL(38,2)) AS value
FROM line_fact WHERE promo_type = 'fixed'""")

CANCEL_RATE_BY_PAYMENT_SQL = with_ctes(ORDER_ONCE, ORDER_FACT, body="""
SELECT payment_method, CAST(count(*) AS BIGINT) AS orders,
       100.0 * avg(CAST(cancelled AS DOUBLE)) AS cancel_pct
FROM order_fact WHERE payment_method IS NOT NULL GROUP BY payment_method""")

REVENUE_AT_RISK_SQL = with_ctes(ORDER_ONCE, ORDER_FACT, body="""
, a AS (
  SELECT count(*) FILTER (WHERE payment_method = 'cod') AS m_orders,
         count(*) FILTER (WHERE payment_method = 'cod' AND cancelled) AS m_cancel,
         count(*) FILTER (WHERE payment_method = 'credit_card') AS b_orders,
         count(*) FILTER (WHERE payment_method = 'credit_card' AND cancelled) AS b_cancel,
         avg(CAST(order_revenue AS DOUBLE)) FILTER (WHERE payment_method = 'cod' AND cancelled) AS mcr
  FROM order_fact),
b AS (
  SELECT COALESCE(CAST(m_cancel AS DOUBLE) / NULLIF(m_orders, 0), 0.0) AS method_cancel_rate,
         COALESCE(CAST(b_cancel AS DOUBLE) / NULLIF(b_orders, 0), 0.0) AS benchmark_cancel_rate,
         CAST(m_orders AS BIGINT) AS method_orders, COALESCE(mcr, 0.0) AS mean_cancelled_revenue
  FROM a)
SELECT method_cancel_rate, benchmark_cancel_rate,
       greatest(method_cancel_rate - benchmark_cancel_rate, 0.0) AS rate_gap, method_orders,
       mean_cancelled_revenue,
       greatest(method_cancel_rate - benchmark_cancel_rate, 0.0) * method_orders * mean_cancelled_revenue AS value
FROM b""")

CHANNEL_DEVICE_QUALITY_SQL = with_ctes(ORDER_ONCE, body="""
, base AS (
  SELECT o.order_id, o.customer_id, o.order_source, o.device_type, o.order_status, p.payment_value
  FROM order_once o LEFT JOIN (SELECT DISTINCT order_id, payment_value FROM payments) p
    ON o.order_id = p.order_id
  WHERE o.order_source IS NOT NULL AND o.device_type IS NOT NULL),
cells AS (
  SELECT order_source, device_type, CAST(count(*) AS BIGINT) AS orders,
         100.0 * avg(CASE WHEN order_status = 'cancelled' THEN 1.0 ELSE 0.0 END) AS cancel_pct,
         avg(CAST(payment_value AS DOUBLE)) AS mean_payment
  FROM base GROUP BY order_source, device_type HAVING count(*) >= 500),
rep AS (
  SELECT order_source, device_type, 100.0 * avg(CASE WHEN n > 1 THEN 1.0 ELSE 0.0 END) AS repeat_pct
  FROM (SELECT order_source, device_type, customer_id, count(*) AS n FROM base
        WHERE customer_id IS NOT NULL GROUP BY order_source, device_type, customer_id)
  GROUP BY order_source, device_type)
SELECT c.order_source, c.device_type, c.orders, c.cancel_pct, c.mean_payment, r.repeat_pct,
       c.order_source || ' / ' || c.device_type AS label
FROM cells c LEFT JOIN rep r ON c.order_source = r.order_source AND c.device_type = r.device_type""")

_CHANNEL_QUALITY = """channel_q AS (
  SELECT order_source, CAST(count(*) AS BIGINT) AS orders, avg(CAST(order_revenue AS DOUBLE)) AS aov,
         100.0 * avg(CAST(cancelled AS DOUBLE)) AS cancel_pct
  FROM order_fact WHERE order_source IS NOT NULL GROUP BY order_source HAVING count(*) >= 2000)"""

CHANNEL_QUALITY_SQL = with_ctes(ORDER_ONCE, ORDER_FACT, _CHANNEL_QUALITY, body="SELECT * FROM channel_q")

CHANNEL_EXTREMES_SQL = with_ctes(ORDER_ONCE, ORDER_FACT, _CHANNEL_QUALITY, body="""
SELECT * FROM (SELECT 'best_aov' AS measure, order_source, aov AS value FROM channel_q
               WHERE aov IS NOT NULL ORDER BY aov DESC, order_source LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'best_cancel', order_source, cancel_pct FROM channel_q
               WHERE cancel_pct IS NOT NULL ORDER BY cancel_pct ASC, order_source LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'worst_cancel', order_source, cancel_pct FROM channel_q
               WHERE cancel_pct IS NOT NULL ORDER BY cancel_pct DESC, order_source LIMIT 1)""")

BASKET_METRICS_SQL = """
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(unit_price * quantity) AS DOUBLE) / NULLIF(count(DISTINCT order_id), 0) AS aov,
       CAST(sum(quantity) AS DOUBLE) / NULLIF(count(DISTINCT order_id), 0) AS units_per_order
FROM order_items"""

ORDER_OUTCOME_RATES_SQL = with_ctes(ORDER_ONCE, body="""
, o AS (SELECT count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
               count(*) FILTER (WHERE order_status = 'cancelled') AS cancelled_orders,
               count(*) AS all_orders FROM order_once),
r AS (SELECT count(DISTINCT order_id) AS returned_orders FROM order_returns)
SELECT CAST(returned_orders AS BIGINT) AS returned_orders, CAST(delivered_orders AS BIGINT) AS delivered_orders,
       100.0 * returned_orders / NULLIF(delivered_orders, 0) AS return_rate_order_pct,
       CAST(cancelled_orders AS BIGINT) AS cancelled_orders, CAST(all_orders AS BIGINT) AS all_orders,
       100.0 * cancelled_orders / NULLIF(all_orders, 0) AS cancel_rate_pct
FROM r CROSS JOIN o""")

RETURN_REASON_MIX_SQL = with_ctes(RETURN_FACT, body="""
, c AS (SELECT return_reason, count(*) AS n FROM return_fact WHERE return_reason IS NOT NULL
        GROUP BY return_reason)
SELECT return_reason, CAST(n AS BIGINT) AS return_rows, 100.0 * n / sum(n) OVER () AS pct FROM c""")

RETURN_RATE_BY_GROUP_SQL = with_ctes(ORDER_ONCE, LINE_FACT, RETURN_FACT, body="\n".join([""] + [
    ("UNION ALL\n" if i else "") + f"""SELECT '{d}' AS dimension, COALESCE(l.g, r.g) AS group_value,
       CAST(l.n AS BIGINT) AS line_rows, CAST(r.n AS BIGINT) AS return_rows,
       100.0 * r.n / NULLIF(l.n, 0) AS return_rate_pct
FROM (SELECT {d} AS g, count(*) AS n FROM line_fact WHERE {d} IS NOT NULL GROUP BY {d}) l
FULL OUTER JOIN (SELECT {d} AS g, count(*) AS n FROM return_fact WHERE {d} IS NOT NULL GROUP BY {d}) r
  ON l.g = r.g"""
    for i, d in enumerate(("size", "category"))]))

REFUND_SHARE_SQL = with_ctes(RETURN_FACT, body="""
, t AS (SELECT sum(refund_amount) AS total FROM return_fact)
SELECT category, CAST(sum(refund_amount) AS DECIMAL(38,2)) AS refund_total,
       100.0 * CAST(sum(refund_amount) AS DOUBLE) / NULLIF(CAST(max(t.total) AS DOUBLE), 0) AS refund_share_pct
FROM return_fact CROSS JOIN t WHERE category IS NOT NULL GROUP BY category""")

REFUND_SAVINGS_SQL = with_ctes(RETURN_FACT, body="""
SELECT CAST(COALESCE(sum(refund_amount) FILTER (WHERE category = 'Streetwear' AND return_reason = 'wrong_size'), 0)
            AS DECIMAL(38,2)) AS refunds,
       0.10 * CAST(COALESCE(sum(refund_amount) FILTER (WHERE category = 'Streetwear'
                                                        AND return_reason = 'wrong_size'), 0) AS DOUBLE) AS value
FROM return_fact""")

_INVENTORY_HEALTH = """inv_health AS (
  SELECT category, CAST(count(*) AS BIGINT) AS snapshots,
         avg(CAST(stockout_flag AS DOUBLE)) AS stockout_rate, avg(CAST(overstock_flag AS DOUBLE)) AS overstock_rate,
         avg(CAST(days_of_supply AS DOUBLE)) AS mean_days_of_supply, avg(CAST(fill_rate AS DOUBLE)) AS mean_fill_rate
  FROM (SELECT DISTINCT * FROM inventory) WHERE category IS NOT NULL GROUP BY category)"""

INVENTORY_HEALTH_SQL = with_ctes(_INVENTORY_HEALTH, body="SELECT * FROM inv_health")

CATEGORY_PORTFOLIO_SQL = with_ctes(ORDER_ONCE, LINE_FACT, RETURN_FACT, _INVENTORY_HEALTH, body="""
, c AS (SELECT category, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
               CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit, CAST(count(*) AS BIGINT) AS lines
        FROM line_fact WHERE category IS NOT NULL GROUP BY category),
r AS (SELECT category, count(*) AS n FROM return_fact WHERE category IS NOT NULL GROUP BY category)
SELECT c.category, c.revenue, c.gross_profit, c.lines,
       CAST(c.revenue AS DOUBLE) / NULLIF(CAST(sum(c.revenue) OVER () AS DOUBLE), 0) AS revenue_share,
       CAST(c.gross_profit AS DOUBLE) / NULLIF(CAST(c.revenue AS DOUBLE), 0) AS margin,
       CAST(COALESCE(r.n, 0) AS DOUBLE) / NULLIF(c.lines, 0) AS return_rate,
       h.stockout_rate, h.overstock_rate, h.mean_days_of_supply, h.mean_fill_rate
FROM c LEFT JOIN r ON c.category = r.category LEFT JOIN inv_health h ON c.category = h.category""")

NEW_VS_REPEAT_SQL = with_ctes(ORDER_ONCE, ORDER_COHORT, body="""
SELECT order_year, CAST(count(*) FILTER (WHERE months_offset = 0) AS BIGINT) AS new_orders,
       CAST(count(*) FILTER (WHERE months_offset <> 0) AS BIGINT) AS repeat_orders,
       CAST(count(*) AS BIGINT) AS total_orders,
       100.0 * count(*) FILTER (WHERE months_offset = 0) / count(*) AS new_pct,
       100.0 * count(*) FILTER (WHERE months_offset <> 0) / count(*) AS repeat_pct
FROM order_cohort GROUP BY order_year""")

_RETENTION = """retention AS (
  SELECT s.cohort_year, CAST(o.m AS INTEGER) AS months_offset, CAST(s.cohort_size AS BIGINT) AS cohort_size,
         CAST(COALESCE(r.retained, 0) AS BIGINT) AS retained,
         COALESCE(100.0 * COALESCE(r.retained, 0) / NULLIF(s.cohort_size, 0), 0.0) AS retention_pct
  FROM (SELECT cohort_year, count(DISTINCT customer_id) AS cohort_size FROM order_cohort
        WHERE cohort_year BETWEEN 2013 AND 2021 GROUP BY cohort_year) s
  CROSS JOIN (VALUES (1), (3), (6), (12)) o(m)
  LEFT JOIN (SELECT cohort_year, months_offset, count(DISTINCT customer_id) AS retained FROM order_cohort
             WHERE cohort_year BETWEEN 2013 AND 2021 AND months_offset IN (1, 3, 6, 12)
             GROUP BY cohort_year, months_offset) r
    ON s.cohort_year = r.cohort_year AND o.m = r.months_offset)"""

COHORT_RETENTION_SQL = with_ctes(ORDER_ONCE, ORDER_COHORT, _RETENTION, body="SELECT * FROM retention")

MEAN_RETENTION_SQL = with_ctes(ORDER_ONCE, ORDER_COHORT, _RETENTION, body="""
SELECT months_offset, CAST(count(*) AS BIGINT) AS cohorts, avg(round_even(retention_pct, 1)) AS mean_retention_pct
FROM retention GROUP BY months_offset""")

LAPSED_CUSTOMERS_SQL = """
WITH ref AS (SELECT max(order_date) AS reference_date FROM shop_orders),
last AS (SELECT customer_id, max(order_date) AS last_order FROM shop_orders
         WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT ref.reference_date,
       CAST(count(*) FILTER (WHERE ref.reference_date - last.last_order BETWEEN 60 AND 90) AS BIGINT)
         AS lapsed_customers,
       CAST(count(last.customer_id) AS BIGINT) AS customers
FROM ref LEFT JOIN last ON true GROUP BY ref.reference_date"""

REPEAT_PURCHASE_RATE_SQL = """
WITH c AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM shop_orders
           WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(count(*) AS BIGINT) AS customers, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeat_customers,
       100.0 * count(*) FILTER (WHERE n > 1) / NULLIF(count(*), 0) AS repeat_purchase_rate_pct
FROM c"""

_CATEGORY_PNL = """pnl AS (
  SELECT c.category, c.revenue, c.total_cogs, c.total_discounts,
         CAST(COALESCE(r.refunds, 0) AS DECIMAL(38,2)) AS total_refunds,
         CAST(c.revenue - c.total_cogs - c.total_discounts - COALESCE(r.refunds, 0) AS DECIMAL(38,2)) AS net_profit
  FROM (SELECT category, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
               CAST(sum(cogs * quantity) AS DECIMAL(38,2)) AS total_cogs,
               CAST(sum(discount_amount) AS DECIMAL(38,2)) AS total_discounts
        FROM line_fact WHERE order_status IS DISTINCT FROM 'cancelled' AND category IS NOT NULL
        GROUP BY category) c
  LEFT JOIN (SELECT category, sum(refund_amount) AS refunds FROM return_fact
             WHERE category IS NOT NULL GROUP BY category) r ON c.category = r.category)"""

CATEGORY_PNL_SQL = with_ctes(ORDER_ONCE, LINE_FACT, RETURN_FACT, _CATEGORY_PNL, body="""
SELECT *, 100.0 * CAST(net_profit AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) AS margin_pct FROM pnl""")

MARGIN_WATERFALL_SQL = with_ctes(ORDER_ONCE, LINE_FACT, RETURN_FACT, _CATEGORY_PNL, body="""
SELECT category, 1 AS step, 'revenue' AS step_name, CAST(revenue AS DECIMAL(38,2)) AS amount,
       CAST(revenue AS DECIMAL(38,2)) AS level FROM pnl
UNION ALL SELECT category, 2, 'cogs', CAST(-total_cogs AS DECIMAL(38,2)),
       CAST(revenue - total_cogs AS DECIMAL(38,2)) FROM pnl
UNION ALL SELECT category, 3, 'discounts', CAST(-total_discounts AS DECIMAL(38,2)),
       CAST(revenue - total_cogs - total_discounts AS DECIMAL(38,2)) FROM pnl
UNION ALL SELECT category, 4, 'refunds', CAST(-total_refunds AS DECIMAL(38,2)),
       CAST(revenue - total_cogs - total_discounts - total_refunds AS DECIMAL(38,2)) FROM pnl
UNION ALL SELECT category, 5, 'net_profit', net_profit, net_profit FROM pnl""")
