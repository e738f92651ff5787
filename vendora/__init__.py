"""vendora: retail analytics and demand forecasting on Spark.

The package audits the raw exports of an online shop (orders, lines,
products, promotions, payments, shipments, returns, inventory, web traffic
and the finance daily series), builds line, order, return and daily marts,
answers the shop's recurring business questions, computes headline KPIs and
forecasts daily revenue and cost for one or many series.

Layout:
    sources    fixed schemas, table loading, writers (Parquet, CSV, JSON)
    functions  column expressions shared by every plan (dates, safe maths)
    operators  generic relational building blocks (spines, arg-max, metrics)
    plans      the business jobs: marts, audits, questions, analytics,
               time series, features, backtests, models and attributions
"""

__version__ = "0.1.0"
