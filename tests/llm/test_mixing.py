import math

from pyspark.sql import functions as F

from vendora.llm.mixing import mix_sources, poisson_distribution


def test_distribution_function(spark):
    rates = [0.0, 0.01, 1.0, 7.5, 900.0]
    rows = spark.createDataFrame([(r,) for r in rates], "rate double").select(
        "rate", poisson_distribution(F.col("rate")).alias("p")).collect()
    for rate, p in rows:
        for k in range(0, len(p), 7):
            exact = math.fsum(math.exp(i * math.log(rate) - rate - math.lgamma(i + 1)) for i in range(k + 1)) if rate else 1
            assert math.isclose(p[k], exact, rel_tol=1e-9, abs_tol=1e-12)
        assert p[-1] > 1 - 1e-9


def test_shares_follow_the_weights(documents):
    docs = documents([(i, "x" * 10) for i in range(9000)], source="large").union(
        documents([(i, "y" * 10) for i in range(10000, 11000)], source="small"))
    mixed = mix_sources(docs, {"large": 1, "small": 1})
    assert mixed.columns == [*docs.columns, "copy"]
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(n["large"] - 5000) < 350 and abs(n["small"] - 5000) < 600
    copies = mixed.where("source = 'small'").groupBy("doc_id").count().groupBy("count").count().collect()
    found = {r[0]: r[1] for r in copies}
    for k in range(2, 8):
        assert abs(found[k] - 1000 * math.exp(-5) * 5 ** k / math.factorial(k)) < 60
    order = [r.doc_id for r in mixed.select("doc_id").collect()]
    assert abs(sum(a < b for a, b in zip(order, order[1:])) / len(order) - 0.5) < 0.05
    assert sorted(order) == sorted(r.doc_id for r in mix_sources(docs, {"large": 1, "small": 1}).collect())


def test_odd_rows(documents):
    docs = documents([(None, "a"), (1, None), (1, None), (2, ""), (3, "text " * 1000)], source=None).withColumn("copy", F.lit(1))
    mixed = mix_sources(docs, scale=5.0)
    assert mixed.columns[-1] == "_copy" and mixed.count() > 0
    assert mix_sources(documents([])).count() == 0
    assert mix_sources(documents([(1, None)])).count() == 0


def test_high_rates(spark, documents):
    """A small source with a large weight: its one document is repeated about 100,000 times."""
    docs = documents(["a" * 100_000], source="big").union(documents([(7, "b")], source="small"))
    mixed = mix_sources(docs, {"big": 1.0, "small": 1.0}, scale=2.0)
    copies = mixed.where("source = 'small'").count()
    assert abs(copies - 100_000) < 2_500
