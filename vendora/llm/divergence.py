"""Audit how the sources of each language differ in their words.

1. A first pass counts in how many documents each term occurs, exactly, and
   keeps those that are frequent enough.
2. The kept terms are dealt to shards. Each shard gets a minimal perfect hash:
   every term has a slot of its own, and the hash stored there tells unknown
   terms apart. Shards are broadcast, at most `TERMS_PER_ROUND` terms at once.
3. A second pass looks up every word of the corpus; the slots of each group
   are counted. Vocabularies beyond one round take further passes.
4. The counts of all sources in one shard form a small matrix, from which all
   pairs of sources are compared, and each source with its whole language.

Only counts are shuffled, packed by shard and source, after each task has added
up its own. A source that holds much of the corpus adds no more rows than others.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendora.llm.hashing import FOLDED, mix, prefix_sums, span_hashes
from vendora.llm.shared import read_corpus, store, text_blocks

#: Letters: A to Z in either case and everything beyond ASCII.
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
TERM_BYTES = np.array([65 <= b <= 90 or 97 <= b <= 122 or b > 127 for b in range(256)])
MIN_DOCUMENTS = 3
SCALE_STEPS = 3  # 1000 ** 3: shares are counted in billionths
TOP_TERMS = 200
TERMS_PER_ROUND = 4 << 20
TERMS_PER_SHARD = 1 << 12
#: Counts in one shard's matrix of sources and terms.
MATRIX = 1 << 21
BYTES_AT_ONCE = 1 << 19
DISTINCT_AT_ONCE = 1 << 17
TOKENS_AT_ONCE = 1 << 21
EMPTY = 0xFFFF
COUNT_SCHEMA = "lang string, part int, source string, slots binary, counts binary"


def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, term, n): documents with the term, added up within the task as far as memory is bounded."""
    def found() -> Iterator[pa.RecordBatch]:
        for lang, terms in counts.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(terms), pa.string()),
                                              "term": pa.array(list(terms), pa.string()),
                                              "n": pa.array(list(terms.values()), pa.int64())})
        counts.clear()

    counts: dict[str, Counter] = defaultdict(Counter)
    for block in text_blocks(batches, "text"):
        for lang, text in zip(block.column("lang").to_pylist(), block.column("text").to_pylist()):
            text = text.encode().lower().decode()
            counts[lang].update({m[0] for m in TERM.finditer(text)} if len(text) > BYTES_AT_ONCE else set(TERM.findall(text)))
        if sum(map(len, counts.values())) > DISTINCT_AT_ONCE:
            yield from found()
    yield from found()


def located_hashes(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all terms with A-Z lower-cased, and the text of each; long texts come in steps that end between terms."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    stops = np.cumsum([len(t) + 1 for t in texts])
    at = 0
    while at < len(data):
        end = at + BYTES_AT_ONCE
        while end < len(data) and TERM_BYTES[data[end:end + BYTES_AT_ONCE]].all():
            end += BYTES_AT_ONCE
        end += int(np.argmin(TERM_BYTES[data[end:end + BYTES_AT_ONCE]])) if end < len(data) else 0
        part = data[at:end]
        edges = np.flatnonzero(np.diff(TERM_BYTES[part], prepend=False, append=False))
        yield (span_hashes(prefix_sums(part, FOLDED), edges[::2], edges[1::2]),
               np.searchsorted(stops, at + edges[::2], "right"))
        at = end


def _position(hashes: np.ndarray, level: int, size) -> np.ndarray:
    return (mix(hashes + np.uint64(level * 0x9E37 + 1)) % np.asarray(size).astype(np.uint64)).astype(np.int64)


def perfect_hash(hashes: np.ndarray) -> list[np.ndarray]:
    """Tables that give each of some different hashes its index: the first place that it has to itself."""
    tables, left = [], np.arange(len(hashes))
    while len(left):
        size = len(left) + len(left) // 2
        position = _position(hashes[left], len(tables), size)
        alone = np.bincount(position, minlength=size)[position] == 1
        table = np.full(size, EMPTY, np.uint16)
        table[position[alone]] = left[alone]
        tables.append(table)
        left = left[~alone]
    return tables


class PerfectHashes:
    """The perfect hashes of many shards, looked up side by side.

    ``shards`` holds (lang, part, hashes); ``parts`` the number of parts of each language.
    """

    def __init__(self, shards: list[tuple[str, int, np.ndarray]], parts: dict[str, int]):
        self.keys = np.concatenate([h for *_, h in shards])
        self.base = np.cumsum([0] + [len(h) for *_, h in shards])
        self.names = [(lang, part) for lang, part, _ in shards]
        #: Number and first part of each language, and the shard of each part, or -1 if it is not in this round.
        self.lang = {lang: i for i, lang in enumerate(parts)}
        self.parts = np.array(list(parts.values()))
        self.first = np.cumsum(self.parts) - self.parts
        self.shard = np.full(self.parts.sum(), -1)
        self.shard[[self.first[self.lang[lang]] + part for lang, part in self.names]] = np.arange(len(shards))
        built = [perfect_hash(h) for *_, h in shards]
        self.levels = []
        for level in range(max(map(len, built))):
            tables = [t[level] if level < len(t) else np.zeros(0, np.uint16) for t in built]
            sizes = np.array([len(t) for t in tables])
            self.levels.append((np.concatenate(tables), np.cumsum(sizes) - sizes, sizes))

    def slots(self, lang: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are kept terms of the language beside them, and their slots. Unknown languages are -1."""
        row = np.flatnonzero(lang >= 0)
        shard = self.shard[self.first[lang[row]] + np.mod(hashes[row].view(np.int64), self.parts[lang[row]])]
        row, shard = row[shard >= 0], shard[shard >= 0]
        rows, slots = [], []
        for level, (table, start, size) in enumerate(self.levels):
            size = size[shard]
            if not size.all():
                row, shard, size = row[size > 0], shard[size > 0], size[size > 0]
            slot = table[start[shard] + _position(hashes[row], level, size)]
            hit = slot != EMPTY
            at = self.base[shard[hit]] + slot[hit]
            known = self.keys[at] == hashes[row[hit]]
            rows.append(row[hit][known])
            slots.append(at[known])
            row, shard = row[~hit], shard[~hit]
        return np.concatenate(rows), np.concatenate(slots)


def _recount(texts: DataFrame, hashes: PerfectHashes) -> DataFrame:
    """(lang, part, source, slots, counts): each task's occurrences of the terms of ``hashes``."""
    shared = texts.sparkSession.sparkContext.broadcast(hashes)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        width = table.base[-1]
        groups: dict[tuple[str, str], int] = {}
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            place, count = np.unique(np.concatenate(held), return_counts=True)
            group, slot = np.divmod(place, width)
            shard = np.searchsorted(table.base, slot, "right") - 1
            first = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(shard, prepend=-1) != 0))
            slot, count, names = (slot - table.base[shard]).astype("<u2"), count.astype("<u4"), list(groups)
            return _counted([(*table.names[shard[a]], names[group[a]][1], slot[a:b].tobytes(), count[a:b].tobytes())
                             for a, b in zip(first, np.append(first[1:], len(place)))])

        for block in text_blocks(batches, "text"):
            keys = list(zip(block.column("lang").to_pylist(), block.column("source").to_pylist()))
            group = np.array([groups.setdefault(key, len(groups)) for key in keys])
            lang = np.array([table.lang.get(key[0], -1) for key in keys])
            for hashes, text in located_hashes(block.column("text").cast(pa.binary()).to_pylist()):
                row, slot = table.slots(lang[text], hashes)
                held.append(group[text[row]] * width + slot)
            if sum(map(len, held)) > TOKENS_AT_ONCE:
                yield flush()
                held.clear()
        if held:
            yield flush()

    return texts.mapInArrow(run, COUNT_SCHEMA)


def _counted(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int32(), pa.string(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, kinds)],
                                      ["lang", "part", "source", "slots", "counts"])


def add_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each (lang, part, source) of rows that are sorted by these; counts become 64-bit integers."""
    def row() -> pa.RecordBatch:
        slot = np.flatnonzero(total)
        return _counted([(*current, slot.astype("<u2").tobytes(), total[slot].astype("<i8").tobytes())])

    current, total = None, np.zeros(EMPTY, np.int64)
    for batch in batches:
        for *key, slots, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if current is not None and key != current:
                yield row()
                total[:] = 0
            current = key
            total[np.frombuffer(slots, "<u2")] += np.frombuffer(counts, "<u4")
    if current is not None:
        yield row()


def shares(counts: np.ndarray, total) -> np.ndarray:
    """1 + floor(10^9 (counts + 1) / total), without overflow for totals up to 10^16."""
    rest = (counts + 1).astype(np.uint64)
    total = np.asarray(total).astype(np.uint64)
    out, rest = rest // total, rest % total
    for _ in range(SCALE_STEPS):
        rest = rest * np.uint64(1000)
        out, rest = out * np.uint64(1000) + rest // total, rest % total
    return out.astype(np.int64) + 1


def compare_sources(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, part, item, value) of each shard: sums for pairs of sources, and each source's leading terms."""
    for batch in batches:
        for at in range(batch.num_rows):
            lang, terms, found, groups, kept = (c[at].as_py() for c in batch.columns)
            names = [g["source"] for g in groups]
            totals = np.array([g["n"] for g in groups]) + kept
            counts = np.zeros((len(names), len(terms)), np.int64)
            number = {name: i for i, name in enumerate(names)}
            for row in found:
                counts[number[row["source"]], np.frombuffer(row["slots"], "<u2")] = np.frombuffer(row["counts"], "<i8")
            p = shares(counts, totals[:, None])
            whole = shares(counts.sum(axis=0), totals.sum() - kept * (len(names) - 1))
            order = np.argsort(np.array([t.encode() for t in terms], object), kind="stable")
            for i, name in enumerate(names):
                value = ((p[i] - p) ** 2 // p).sum(axis=1)
                rows = [("pair", other, int(v)) for other, v in zip(names, value) if other != name]
                leading = order[(counts[i, order] > 0) & (p[i, order] > whole[order])]
                value = (p[i, leading] - whole[leading]) ** 2 // whole[leading]
                best = np.argsort(-value, kind="stable")[:TOP_TERMS]
                rows += [("term", terms[leading[b]], int(value[b])) for b in best]
                part, item, value = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(rows), pa.string()), pa.array([name] * len(rows), pa.string()),
                     pa.array(part, pa.string()), pa.array(item, pa.string()), pa.array(value, pa.int64())],
                    ["lang", "source", "part", "item", "value"])


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [hashes for hashes, _ in located_hashes(batch.column("term").cast(pa.binary()).to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found).view(np.int64))],
                                         ["lang", "term", "hash"])


def _rounds(shards: DataFrame, parts: dict[str, int]) -> Iterator[PerfectHashes]:
    """Perfect hashes of as many shards at once as may be broadcast."""
    held, size = [], 0
    for row in shards.select("lang", "part", "hashes").orderBy("lang", "part").toLocalIterator():
        held.append((row.lang, row.part, np.array(row.hashes, np.int64).view(np.uint64)))
        size += len(row.hashes)
        if size >= TERMS_PER_ROUND:
            yield PerfectHashes(held, parts)
            held, size = [], 0
    if held:
        yield PerfectHashes(held, parts)


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Each group's share p of a term is 1 + floor(10^9 (count + 1) / (all counts + terms)),
    over terms in at least three documents of the language. In part "pair" the
    value compares a source with each other one: the sum of floor((p - q)^2 / q)
    over all terms. In part "term" it does so for single terms and the whole
    language: up to 200 terms that the source uses more than the language does.
    Ranks start at 1; ties are in order of the item.

    Nulls count as empty strings, repeated rows count each time, sources without
    terms are compared too, and other columns don't matter. An empty table gives
    an empty result.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    groups = store(texts.groupBy("lang", "source").agg(F.count("*").alias("documents")), "source-groups")
    kept = store(texts.select("lang", "text").mapInArrow(count_documents, "lang string, term string, n long")
                 .groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_DOCUMENTS)
                 .select("lang", "term").mapInArrow(_hashed, "lang string, term string, hash long"), "kept-terms")
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    shard_size = max(1, min(TERMS_PER_SHARD, MATRIX // most))
    # One row for each language.
    sizes = store(kept.groupBy("lang").agg(F.count("*").alias("kept"), F.ceil(F.count("*") / shard_size).alias("parts")),
                  "vocabulary-sizes")
    parts = {r.lang: r.parts for r in sizes.collect()}
    shards = store(kept.join(sizes, "lang").withColumn("part", F.pmod("hash", "parts").cast("int"))
                   .groupBy("lang", "part", "kept").agg(F.collect_list(F.struct("hash", "term")).alias("t"))
                   .select("lang", "part", "kept", F.col("t.hash").alias("hashes"), F.col("t.term").alias("terms")), "shards")
    counts = docs.sparkSession.createDataFrame([], COUNT_SCHEMA)
    for hashes in _rounds(shards, parts):
        counts = counts.union(store(_recount(texts, hashes).repartition("lang", "part")
                                    .sortWithinPartitions("lang", "part", "source").mapInArrow(add_counts, COUNT_SCHEMA),
                                    "term-counts"))
    return _ranked(groups, shards, counts)


def _totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = [int(np.frombuffer(c, "<i8").sum()) for c in batch.column("counts").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("source"), pa.array(n, pa.int64())],
                                         ["lang", "source", "n"])


def _ranked(groups: DataFrame, shards: DataFrame, counts: DataFrame) -> DataFrame:
    totals = (counts.select("lang", "source", "counts").mapInArrow(_totals, "lang string, source string, n long")
              .groupBy("lang", "source").agg(F.sum("n").alias("n")))
    sources = store(groups.join(totals, ["lang", "source"], "left").groupBy("lang")
                    .agg(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n"))).alias("groups")),
                    "source-totals")
    found = counts.groupBy("lang", "part").agg(F.collect_list(F.struct("source", "slots", "counts")).alias("found"))
    compared = store(shards.join(found, ["lang", "part"]).join(sources, "lang")
                     .select("lang", "terms", "found", "groups", "kept")
                     .mapInArrow(compare_sources, "lang string, source string, part string, item string, value long"),
                     "compared")
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
             .where("source != item")
             .join(compared.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")),
                   ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    leading = compared.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", rank).union(leading)


def divergence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the documents differ, for each language."""
    return source_divergence(read_corpus(spark, data_dir, "documents"))
