"""The 33 headline business metrics as one row (and one JSON object).

All marts are built once as DataFrames and every metric is a one-row
aggregate over them; the row is the cross join of those one-row frames, so
the whole summary is a single Spark plan in which identical scans and
shuffles of the shared marts are reused. Line-level metrics (promotion
types, category shares, promotion penetration) roll up one small frame of
line cells and order-level ones (cancellation by payment method, revenue at
risk, channel quality) one small frame of order cells, so each is read once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.functions.columns import pct
from vendora.plans import commerce as c
from vendora.plans.marts import daily_funnel, daily_series, order_facts, return_facts
from vendora.session import cut_lineage
from vendora.sources.tables import load_tables
from vendora.sources.writers import write_json_row


# Output order of the 33 metrics.
KPI_COLUMNS = (
    "pre_2019_avg_daily_revenue", "post_2019_avg_daily_revenue", "revenue_drop_pct_after_2018",
    "corr_revenue_orders", "corr_revenue_sessions", "corr_revenue_conversion_proxy",
    "fixed_promo_margin_pct", "fixed_promo_gp_vnd", "cod_cancel_pct", "credit_card_cancel_pct",
    "streetwear_revenue_share_pct", "streetwear_refund_share_pct", "streetwear_stockout_pct",
    "streetwear_overstock_pct", "streetwear_days_of_supply", "cod_revenue_at_risk_vnd",
    "streetwear_wrong_size_10pct_savings_vnd", "weekday_best", "weekday_worst", "peak_month",
    "trough_month", "aov_vnd", "units_per_order", "promo_penetration_pct", "repeat_purchase_rate_pct",
    "return_rate_order_pct", "cancel_rate_pct", "best_channel_aov_name", "best_channel_aov_vnd",
    "best_channel_cancel_name", "best_channel_cancel_pct", "worst_channel_cancel_name",
    "worst_channel_cancel_pct",
)


def _values(df: DataFrame, key_col: str, picks: dict[str, tuple]) -> DataFrame:
    """One-row frame: for each output name, ``value`` of the row whose
    ``key_col`` equals ``key``, for ``picks = {name: (key, value)}``. All
    picks from one frame share one aggregate, so the frame is computed once."""
    return df.agg(*[F.max(F.when(F.col(key_col) == F.lit(key), value)).alias(name)
                    for name, (key, value) in picks.items()])


def kpi_summary(tables) -> DataFrame:
    """Build the marts and compute the headline metrics in one row.

    Every source frame (marts and per-group results) appears once in the
    plan: metrics that read the same frame are picked in one aggregate.
    """
    daily = daily_series(tables["daily_revenue"])
    funnel = daily_funnel(tables["daily_revenue"], tables["web_traffic"], tables["shop_orders"])
    orders = order_facts(tables["shop_orders"], tables["order_items"], tables["products"],
                         tables["order_returns"])
    returns = return_facts(tables["order_returns"], tables["products"])
    # The two cell frames feed several metrics each; Spark would prune them
    # differently per metric and read the lines again for each, so they are
    # checkpointed once (a few dozen rows each) in the checkpoint folder.
    cells = cut_lineage(c.line_cells(c.promo_lines(tables)))

    shift = c.regime_shift(daily).select(
        F.col("pre_avg_revenue").alias("pre_2019_avg_daily_revenue"),
        F.col("post_avg_revenue").alias("post_2019_avg_daily_revenue"),
        F.col("drop_pct").alias("revenue_drop_pct_after_2018"))
    corr = c.revenue_correlations(funnel)
    types = c.promo_type_economics(cells)
    ocells = cut_lineage(c.order_cells(orders))
    cancel = c.cancel_rate_by_payment(ocells)
    portfolio = c.category_portfolio(cells, returns, tables["inventory"])
    refunds = c.refund_share(returns)
    peaks = c.peak_and_trough(c.monthly_profile(daily), c.weekday_profile(daily))
    basket = c.basket_metrics(tables["order_items"])
    outcome = c.order_outcome_rates(tables["shop_orders"], tables["order_returns"])
    extremes = c.channel_extremes(c.channel_quality(ocells))
    hundred = F.lit(100.0)

    parts = [
        shift,
        _values(corr, "measure", {
            "corr_revenue_orders": ("orders", F.col("correlation")),
            "corr_revenue_sessions": ("sessions", F.col("correlation")),
            "corr_revenue_conversion_proxy": ("conversion_proxy", F.col("correlation"))}),
        _values(types, "promo_type", {
            "fixed_promo_margin_pct": ("fixed", hundred * F.col("margin")),
            "fixed_promo_gp_vnd": ("fixed", F.col("gross_profit").cast("double"))}),
        _values(cancel, "payment_method", {
            "cod_cancel_pct": ("cod", F.col("cancel_pct")),
            "credit_card_cancel_pct": ("credit_card", F.col("cancel_pct"))}),
        _values(portfolio, "category", {
            "streetwear_revenue_share_pct": ("Streetwear", hundred * F.col("revenue_share")),
            "streetwear_stockout_pct": ("Streetwear", hundred * F.col("stockout_rate")),
            "streetwear_overstock_pct": ("Streetwear", hundred * F.col("overstock_rate")),
            "streetwear_days_of_supply": ("Streetwear", F.col("mean_days_of_supply"))}),
        _values(refunds, "category", {
            "streetwear_refund_share_pct": ("Streetwear", F.col("refund_share_pct"))}),
        c.revenue_at_risk(ocells).select(F.col("value").alias("cod_revenue_at_risk_vnd")),
        c.refund_savings(returns).select(F.col("value").alias("streetwear_wrong_size_10pct_savings_vnd")),
        _values(peaks, "measure", {
            "weekday_best": ("weekday_best", F.col("label")),
            "weekday_worst": ("weekday_worst", F.col("label")),
            "peak_month": ("peak_month", F.col("label").try_cast("int")),
            "trough_month": ("trough_month", F.col("label").try_cast("int"))}),
        basket.select(F.col("aov").alias("aov_vnd"), "units_per_order"),
        cells.agg(pct(F.coalesce(F.sum(F.when(F.col("promo_used"), F.col("lines"))), F.lit(0)),
                      F.sum("lines"))
                  .alias("promo_penetration_pct")),
        c.repeat_purchase_rate(tables["shop_orders"]).select("repeat_purchase_rate_pct"),
        outcome.select("return_rate_order_pct", "cancel_rate_pct"),
        _values(extremes, "measure", {
            "best_channel_aov_name": ("best_aov", F.col("order_source")),
            "best_channel_aov_vnd": ("best_aov", F.col("value")),
            "best_channel_cancel_name": ("best_cancel", F.col("order_source")),
            "best_channel_cancel_pct": ("best_cancel", F.col("value")),
            "worst_channel_cancel_name": ("worst_cancel", F.col("order_source")),
            "worst_channel_cancel_pct": ("worst_cancel", F.col("value"))}),
    ]
    return reduce(lambda a, b: a.crossJoin(b), parts).select(*KPI_COLUMNS)


def kpi_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_summary(load_tables(spark, data_dir))


def write_kpi_summary(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Compute the metrics and write them as one UTF-8 JSON object."""
    row = kpi_summary_job(spark, data_dir)
    write_json_row(row, out_path)
    return row
