"""How likely an order is to be cancelled, judged when it is placed.

A logistic regression learns from the orders before a date and is stored, so
new orders are scored without fitting. It sees how the order was placed and
paid, what it holds, who placed it, and how that customer's orders of earlier
days ended. A customer's past is summed to one row a day before it is added up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendora.functions.columns import as_double
from vendora.operators.artifacts import stored
from vendora.operators.relational import one_per_key
from vendora.plans.marts import orders_once
from vendora.session import written
from vendora.sources.tables import load_tables

SCORED_FROM = dt.date(2021, 7, 2)
LABELS = ["payment_method", "device_type", "order_source", "age_group", "acquisition_channel"]
MEASURES = ["log_value", "lines", "promoted", "streetwear", "past_orders", "past_cancelled"]
SETTINGS = {"regParam": 0.0005, "maxIter": 60}
#: Risks stay this far from 0 and 1.
MARGIN = 1e-6


def order_traits(shop_orders: DataFrame, order_items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """(order_id, order_date, cancelled, traits...) of every dated order; ``cancelled`` is null without a status.

    No trait depends on the status of the order itself or of one of the same day or later.
    """
    orders = (orders_once(shop_orders).where("order_date is not null")
              .withColumn("cancelled", F.col("order_status") == "cancelled"))
    days = (orders.where("customer_id is not null").groupBy("customer_id", "order_date")
            .agg(F.count("cancelled").alias("orders"), F.count_if("cancelled").alias("lost")))
    before = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    past = days.select("customer_id", "order_date", F.sum("orders").over(before).alias("orders"), F.sum("lost").over(before).alias("lost"))
    value = F.greatest(as_double(F.sum(F.col("unit_price") * F.col("quantity"))), F.lit(0.0))
    baskets = (order_items.select("order_id", "product_id", "unit_price", "quantity", "promo_id")
               .join(products.select("product_id", "category"), "product_id", "left").groupBy("order_id")
               .agg(F.log1p(value).alias("log_value"), F.count(F.lit(1)).alias("lines"),
                    F.avg(F.col("promo_id").isNotNull().cast("int")).alias("promoted"),
                    F.avg(F.coalesce(F.col("category") == "Streetwear", F.lit(False)).cast("int")).alias("streetwear")))
    people = one_per_key(customers.select("customer_id", "age_group", "acquisition_channel"), ["customer_id"])
    count = F.coalesce("orders", F.lit(0))
    return (orders.join(past, ["customer_id", "order_date"], "left").join(baskets, "order_id", "left").join(people, "customer_id", "left")
            .withColumns({"past_orders": F.log1p(as_double(count)),
                          "past_cancelled": F.coalesce("lost", F.lit(0)) / (count + 10.0)})
            .select("order_id", "order_date", "cancelled", *[F.coalesce(c, F.lit("none")).alias(c) for c in LABELS],
                    *[F.coalesce(as_double(c), F.lit(0.0)).alias(c) for c in MEASURES]))


def fit_risk(known: DataFrame, path: str) -> None:
    """Fit on orders whose end is known and store the model in ``path``.

    One made-up order of either kind, of little weight, keeps both outcomes possible.
    """
    made_up = known.sparkSession.createDataFrame(
        [(end, 0.5, *["none"] * len(LABELS), *[0.0] * len(MEASURES)) for end in (0.0, 1.0)],
        ", ".join(["label double", "weight double", *[f"{c} string" for c in LABELS], *[f"{c} double" for c in MEASURES]]))
    rows = known.select(as_double(F.col("cancelled").cast("int")).alias("label"), F.lit(1.0).alias("weight"), *LABELS, *MEASURES)
    places, flags = [f"{c}_place" for c in LABELS], [f"{c}_flags" for c in LABELS]
    steps = [StringIndexer(inputCols=LABELS, outputCols=places, handleInvalid="keep"), OneHotEncoder(inputCols=places, outputCols=flags),
             VectorAssembler(inputCols=[*flags, *MEASURES], outputCol="features"), LogisticRegression(weightCol="weight", **SETTINGS)]
    Pipeline(stages=steps).fit(written(rows.unionByName(made_up))).write().save(path)


def cancellation_risk(traits: DataFrame, since: dt.date = SCORED_FROM) -> DataFrame:
    """The orders from ``since`` on with their risk, from a model of all earlier ones. It is fitted only if those have changed."""
    known = traits.where((F.col("order_date") < F.lit(since)) & F.col("cancelled").isNotNull())
    model = PipelineModel.load(stored(known, "cancellation-risk", SETTINGS, lambda path: fit_risk(known, path)))
    risk = vector_to_array("probability")[1]
    return (model.transform(traits.where(F.col("order_date") >= F.lit(since)))
            .select("order_id", "order_date", "cancelled", F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), risk)).alias("risk")))


def cancellation_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return cancellation_risk(written(order_traits(t["shop_orders"], t["order_items"], t["customers"], t["products"])))
