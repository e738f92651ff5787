"""Secret scans over every version of every file, each content scanned once.

A ledger table remembers what has been scanned: one row per content (addressed
by its SHA-256) and rule version, with the findings. A scan looks up the
contents of all given versions, runs the rules over contents the ledger has
not seen under the current rules, appends them, and joins the findings back to
every path that holds or held the content. New commits, copies and renames
therefore cost one hash, not one scan.

Everything is built from DataFrame functions. Copies are reduced to their
hashes before anything is shuffled.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendora.llm.arrays import let
from vendora.llm.shared import new_folder, read_corpus, store

#: Kind, pattern, the group whose length counts, and its least length. Kinds
#: are listed in the order in which findings at one place are reported.
RULES = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
#: Change this with any change to the rules: contents are then scanned again.
RULES_VERSION = "1"

LEDGER_SCHEMA = ("blob binary, rules string, "
                 "findings array<struct<start: long, rank: int, kind: string, end: long>>")


def _pieces(text: Column) -> Column:
    """For each rule with a match: lengths of the text before each match, of the match and of the group that counts."""
    def lengths(values: Column) -> Column:
        return F.transform(values, lambda x: F.length(x))

    found = []
    for rank, (kind, pattern, group, least) in enumerate(RULES):
        matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        found.append(F.when(text.rlike(pattern), F.struct(
            F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), F.lit(least).alias("least"),
            F.arrays_zip(lengths(F.split(text, pattern, -1)).alias("before"), lengths(matches).alias("size"),
                         lengths(counted).alias("counted")).alias("parts"))))
    return F.array_compact(F.array(*found))


def scan(contents: DataFrame) -> DataFrame:
    """Ledger rows for (blob, text), one per blob; positions are in code points, ends exclusive."""
    pieces = contents.select("blob", let(F.col("text"), _pieces).alias("rules")).dropDuplicates(["blob"])
    pieces = store(pieces, "secret-matches")
    parts = (pieces.select("blob", F.explode("rules").alias("r"))
             .select("blob", "r.rank", "r.kind", "r.least", F.posexplode("r.parts").alias("nth", "part")))
    # The text is cut at its matches, so running totals give their positions.
    earlier = Window.partitionBy("blob", "rank").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("part.before") + F.coalesce("part.size", F.lit(0))).over(earlier)
    found = (parts.withColumn("end", end.cast("long")).where("part.counted >= least")
             .groupBy("blob").agg(F.array_sort(F.collect_list(F.struct(
                 (F.col("end") - F.col("part.size")).alias("start"), "rank", "kind", "end"))).alias("findings")))
    none = F.array().cast("array<struct<start: bigint, rank: int, kind: string, end: bigint>>")
    return (pieces.select("blob").join(found, "blob", "left")
            .select("blob", F.lit(RULES_VERSION).alias("rules"), F.coalesce("findings", none).alias("findings")))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Findings of all contents scanned so far under the current rules; none if the ledger is new."""
    try:
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    return ledger.where(F.col("rules") == RULES_VERSION).dropDuplicates(["blob"])


def scan_versions(versions: DataFrame, ledger: str, path: str = "path", text: str = "text") -> DataFrame:
    """Findings of every version: (path, blob, findings), one row per input row.

    ``ledger`` is the folder of the ledger table, which is extended. Null text
    counts as empty, null paths are kept, a path may appear with many versions,
    and an empty table gives an empty result. Findings are sorted by start,
    then by the rules' order.
    """
    spark = versions.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    blob = F.unhex(F.sha2(content, 256))
    hashed = store(versions.select(F.col(path).alias("path"), blob.alias("blob")), "versions")
    seen = read_ledger(spark, ledger).select("blob")
    # One version stands for all copies; joining on its path spreads the texts evenly.
    unseen = hashed.groupBy("blob").agg(F.min("path").alias("at")).join(seen, "blob", "left_anti")
    fresh = (versions.select(F.col(path).alias("path"), blob.alias("own"), content.alias("text"))
             .join(unseen, F.col("path").eqNullSafe(F.col("at")) & (F.col("own") == F.col("blob")))
             .select("blob", "text"))
    scan(fresh).write.mode("append").parquet(ledger)
    return (hashed.join(read_ledger(spark, ledger), "blob")
            .select(F.col("path").alias(path), "blob", "findings"))


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, the places, and a digest of them."""
    found = scan_versions(read_corpus(spark, data_dir, "documents"), new_folder(spark, "secret-ledger"), "doc_id")
    places = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")
    total = F.size("findings")
    counts = [(total - F.size(F.array_remove("findings.kind", kind))).cast("long").alias(f"n_{kind}") for kind, *_ in RULES]
    return found.select("doc_id", *counts, F.sha2(places, 256).alias("base_sha256"), places.alias("spans"))
