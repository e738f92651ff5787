import datetime as dt

from pyspark.sql import functions as F

from vendora.plans import risk


def _loss(p):
    return F.avg(-F.log(F.when(F.col("cancelled"), p).otherwise(1 - p)))


def test_risks_beat_the_common_share(spark, sf001):
    rows = risk.cancellation_risk_job(spark, sf001)
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet").dropDuplicates(["order_id"])
    late = F.col("order_date") >= F.lit(risk.SCORED_FROM)
    ended = F.lower(F.trim("order_status")) == "cancelled"
    expected = orders.where(late).select("order_id", "order_date", ended.alias("cancelled"))
    assert rows.count() == expected.count() and rows.drop("risk").exceptAll(expected).isEmpty()
    share = orders.where(~late).agg(F.avg(ended.cast("int"))).first()[0]
    got = rows.where("cancelled is not null").agg(_loss(F.col("risk")).alias("loss"), _loss(F.lit(share)).alias("base"),
                                                  F.avg("risk").alias("risk"), F.avg(F.col("cancelled").cast("int")).alias("share"),
                                                  F.min("risk").alias("least"), F.max("risk").alias("most")).first()
    assert got.loss < got.base and abs(got.risk - got.share) < 0.03 and 0 < got.least <= got.most < 1


def test_later_orders_do_not_change_a_risk(spark, tiny):
    tables = [spark.read.parquet(f"{tiny}/{n}.parquet") for n in ("shop_orders", "order_items", "customers", "products")]
    cut = dt.date(2022, 3, 1)
    changed = tables[0].withColumn("order_status", F.when(F.col("order_date") >= F.lit(cut), "cancelled").otherwise(F.col("order_status")))
    one, two = ({r.order_id: round(r.risk, 12) for r in risk.cancellation_risk(risk.order_traits(o, *tables[1:])).collect()
                 if r.order_date <= cut} for o in (tables[0], changed))
    assert one == two and one


def test_without_earlier_orders(spark, tiny):
    t = [spark.read.parquet(f"{tiny}/{n}.parquet") for n in ("shop_orders", "order_items", "customers", "products")]
    rows = risk.cancellation_risk(risk.order_traits(*t), dt.date(2000, 1, 1))
    assert rows.where("risk > 0 and risk < 1").count() == t[0].select("order_id").distinct().count()
