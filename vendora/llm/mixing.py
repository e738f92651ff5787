"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its share of the text to
its target weight. Each document draws its number of copies from the Poisson
distribution with that mean, by inverting the distribution function at a
uniform number hashed from the document and a seed: the draw needs no shared
state and repeats exactly when a task is run again. Copies are then put in a
random global order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.llm.shared import read_corpus, store

#: Target weights are source sizes to this power: above 0 large sources stay
#: larger, below 1 small sources gain.
EXPONENT = 0.7


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = EXPONENT,
                 source: str = "source", text: str = "text", scale: float = 1.0) -> DataFrame:
    """(source, rate): mean copies per document of each source.

    The expected size of the mixture is ``scale`` times that of ``docs``, in
    bytes of text. Sources absent from ``weights`` get weight 0.
    """
    sizes = docs.groupBy(F.col(source).cast("string").alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0))).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(exponent))
    else:
        known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        weight = F.coalesce(F.try_element_at(known, F.col("source")), F.lit(0.0)).cast("double")
    weighed = sizes.where("size > 0").withColumn("weight", weight)
    total = weighed.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    per_weight = scale * (total["size"] or 0.0) / (total["weight"] or 1.0)
    return weighed.select("source", (F.col("weight") * F.lit(per_weight) / F.col("size")).alias("rate"))


#: Mean of a single draw at most.
MAX_MEAN = 30


def poisson_distribution(rate: Column) -> Column:
    """Distribution function of a Poisson variable at 0, 1, 2, ... until it reaches 1 in doubles."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("values"))

    def step(a: Column, k: Column) -> Column:
        log = a["log"] + F.ln(rate) - F.ln(k)
        total = a["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.array_append(a["values"], total).alias("values"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, step, lambda a: a["values"])
                  ).otherwise(F.array(F.lit(1.0)))


def draw_count(rate: Column) -> Column:
    """Into how many draws of a bounded mean a number of copies is split; their sum has the same distribution."""
    return F.greatest(F.ceil(rate / MAX_MEAN), F.lit(1)).cast("int")


def uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) from a hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0 ** -53)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = EXPONENT,
                seed: int = 7, key: str = "doc_id", text: str = "text", source: str = "source",
                scale: float = 1.0) -> DataFrame:
    """Replicated documents in random order: the input's columns and the number of the copy.

    Rows without a source are a source of their own (weight 0 if ``weights``
    are given). A source whose texts are all empty is left out, as no
    repetition gives it any weight. Equal rows draw equal numbers. The copy
    number's column is named ``copy``, with underscores in front if the input
    has such a column. An empty table gives an empty result.
    """
    copy = "copy"
    while copy in docs.columns:
        copy = f"_{copy}"
    rates = source_rates(docs, weights, exponent, source, text, scale)
    # Stored, so that Spark knows its size and need not shuffle the texts to join it.
    draws = store(rates.select(F.col("source").alias("of"), draw_count(F.col("rate")).alias("draws"), poisson_distribution(
        F.col("rate") / draw_count(F.col("rate"))).alias("distribution")), "source-rates")
    identity = (F.col(f"row.{key}"), F.xxhash64(F.col(f"row.{text}")))

    def drawn(number: Column) -> Column:
        return F.size(F.filter("distribution", lambda p: p <= uniform(seed, *identity, number)))

    first = F.size(F.filter("distribution", lambda p: p <= F.col("u")))
    copies = first + F.when(F.col("draws") > 1, F.aggregate(
        F.sequence(F.lit(2), F.col("draws")), F.lit(0), lambda total, number: total + drawn(number))).otherwise(0)
    return (docs.select(F.struct("*").alias("row"))
            .join(draws, F.col(f"row.{source}").cast("string").eqNullSafe(F.col("of")))
            .withColumn("u", uniform(seed, *identity))
            .withColumn("copies", copies).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("number"))
            .orderBy(F.xxhash64(F.lit(seed + 1), *identity, F.col("number")), "number")
            .select("row.*", F.col("number").alias(copy)))


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table, mixed so that small sources gain weight."""
    return mix_sources(read_corpus(spark, data_dir, "documents"))
