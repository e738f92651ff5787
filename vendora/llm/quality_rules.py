"""Quality rules for documents, with a verdict for each host.

Every document gets its text statistics and the rules it fails. Failures are
counted by host, and each host's failure rate is shrunk towards the rate of
the whole corpus with a beta prior that is estimated from the spread between
hosts: a host with few documents needs stronger evidence. Documents of hosts
whose shrunken rate is too high are rejected together with those that fail
the base rules themselves.

Everything is built from DataFrame functions. Texts are read once and never
shuffled; only the statistics are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.llm.arrays import following, let
from vendora.llm.shared import located, read_corpus, store, without

SPACES = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Length of the windows in which repeated words are found.
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_SYMBOLS_PER_WORD = 0.5
#: Hosts at or above this shrunken failure rate are rejected.
MAX_HOST_RATE = 0.5


def _repeated_words(words: Column) -> Column:
    """Words inside a window of eight that the text holds at least twice."""
    def joined(hashes: Column, step: int) -> Column:
        return let(hashes, lambda h: F.zip_with(h, following(h, step), lambda a, b: F.xxhash64(a, b)))

    windows = joined(joined(joined(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4)
    windows = let(windows, lambda h: F.slice(h, F.lit(1), F.size(h) - (REPEAT_WINDOW - 1)))

    def covered(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(s: Column) -> Column:
            same = F.zip_with(s, following(s), lambda a, b: F.coalesce(a.h == b.h, F.lit(False)))
            return let(same, lambda e: F.filter(
                s, lambda x, i: F.get(e, i) | F.coalesce(F.get(e, i - 1), F.lit(False))))

        starts = F.array_sort(F.transform(let(ranked, twice), lambda x: x.i))
        return let(starts, lambda r: F.aggregate(
            F.zip_with(r, following(r), lambda a, b: F.least(F.lit(REPEAT_WINDOW), F.coalesce(b - a, F.lit(REPEAT_WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    counted = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    return F.when(F.size(words) < REPEAT_WINDOW, F.lit(0)).otherwise(counted)


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(F.translate(line, SPACES, " " * len(SPACES))) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """(key, host) and the text statistics of every row; null text counts as empty."""
    content = F.coalesce(F.col(text), F.lit(""))
    spaced = F.trim(F.translate(content, SPACES, " " * len(SPACES)))

    def counts(words: Column) -> Column:
        return F.struct(F.size(words).alias("n_words"), _repeated_words(words).alias("n_repeat_words"))

    words = F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " +"))
    return docs.select(
        F.col(key).alias("key"), F.col(host).cast("string").alias("host"), let(words, counts).alias("w"),
        F.length(F.translate(content, SPACES + " ", "")).cast("long").alias("word_chars"),
        (F.length(content) - F.length(F.translate(content, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _repeated_lines(content).cast("long").alias("n_dup_lines"),
    ).select("key", "host", F.col("w.n_words").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
             F.col("w.n_repeat_words").cast("long").alias("n_repeat_words"))


def host_verdicts(checked: DataFrame) -> DataFrame:
    """(host, host_rate, host_failed) from rows of (host, failed).

    The prior's mean and strength are fitted by moments over the hosts. With
    no spread between hosts beyond chance every host gets the common rate.
    """
    hosts = checked.groupBy("host").agg(F.count("*").alias("n"), F.count_if("failed").alias("bad"))
    rate = F.col("bad") / F.col("n")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count("*").alias("hosts"),
                      F.sum(rate * rate * F.col("n")).alias("square"), F.sum(1 / F.col("n")).alias("small")).first()
    n = total.n or 1
    mean = (total.bad or 0) / n
    noise = mean * (1 - mean) * (total.hosts or 1) / n
    spread = max((total.square or 0.0) / n - mean * mean - noise, 0.0)
    strength = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e6) if spread > 0 else 1e6
    shrunk = (F.col("bad") + F.lit(mean * strength)) / (F.col("n") + F.lit(strength))
    return hosts.select("host", shrunk.alias("host_rate"), (shrunk >= MAX_HOST_RATE).alias("host_failed"))


def quality(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Statistics, failed rules and verdict of every row.

    Returns (key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, host_rate, kept). A document fails the base rules with too few
    words or too many repeated ones; hosts are also charged with documents full
    of symbols. Rows without a host form a host of their own, repeated rows are
    judged one by one, and an empty table gives an empty result.
    """
    n, repeated = F.col("n_words"), F.col("n_repeat_words")
    base = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
    checked = store(text_statistics(docs, key, text, host)
                    .withColumn("base_failed", base)
                    .withColumn("failed", base | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * n)), "quality")
    verdicts = host_verdicts(checked).withColumnRenamed("host", "of")
    return (checked.join(verdicts, F.col("host").eqNullSafe(F.col("of")), "left")
            .select(F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "host_rate", (~F.col("base_failed") & ~F.col("host_failed")).alias("kept")))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for the documents table, with its sources as hosts."""
    return quality(read_corpus(spark, data_dir, "documents"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Documents that pass the rules and whose host does; every row is judged on its own."""
    docs, row = located(docs)
    return without(docs, lambda: quality(docs, row).where("not kept"), row)
