"""Benchmark passages in training text, found with a positional inverted index.

The index is built once over the whole corpus and stored in shards: for every
term of a shard's documents, the ascending list of its positions. Test items
are cut into windows of ten consecutive words. For each window the terms are
ranked by how often the corpus uses them; every shard starts from the list of
the rarest term and intersects it with the next ones, each list shifted by the
term's offset in the window. Exact phrases have every word in its place,
proximity matches allow each word a small shift.

Windows are dealt into blocks of bounded size, each sent to all shards in
turn, so the size of the test set is not limited by a machine's memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.llm.hashing import term_hashes
from vendora.llm.shared import located, read_corpus, store, text_blocks, without

WINDOW = 10
#: Places by which a word may be off in a proximity match.
SLACK = 2
#: Unused positions between two documents, so that no match crosses them.
GAP = WINDOW + 2 * SLACK
#: Text indexed in one shard. Hashing takes some fifty times as much memory for a moment.
SHARD_BYTES = 512 << 10
#: A task gets all shards of a file in one piece.
SHARDS_PER_FILE = 16
#: Windows that are sent to the tasks at once.
WINDOWS_AT_ONCE = 200_000
CANDIDATES_AT_ONCE = 1 << 18

INDEX_SCHEMA = ("shard string, keys array<long>, counts array<int>, "
                "terms binary, ends binary, positions binary")
MATCH_SCHEMA = ("shard string, slot int, runs array<struct<start: int, end: int>>, "
                "items array<string>, near array<string>")


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the positional index of all documents: one row per shard.

    ``terms`` are sorted term hashes, ``ends`` where each term's list ends in
    ``positions``; positions run over the shard's documents with gaps between them.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in enumerate(text_blocks(batches, "text", SHARD_BYTES)):
            terms, counts = term_hashes(block.column("text").cast(pa.binary()).to_pylist())
            place = np.arange(len(terms)) + GAP * np.repeat(np.arange(len(counts)), counts)
            order = np.argsort(terms)
            new = np.diff(terms[order], prepend=~terms[order][:1]) != 0
            packed = np.sort((np.cumsum(new) << 32) | place[order])
            row = {
                "shard": [f"{TaskContext.get().partitionId()}-{number}"],
                "keys": [block.column("key").to_pylist()],
                "counts": [counts.tolist()],
                "terms": [terms[order][new].tobytes()],
                "ends": [np.append(np.flatnonzero(new)[1:], len(terms)).astype(np.int32).tobytes() if len(terms) else b""],
                "positions": [(packed & 0xFFFFFFFF).astype(np.int32).tobytes()],
            }
            types = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row.values(), types)], list(row))

    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return store(source.mapInArrow(run, INDEX_SCHEMA), "positional-index", rows_per_file=SHARDS_PER_FILE)


def test_windows(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows of the test items: (terms, items), items as strings.

    An item of fewer than ten words is one window; one without words has none.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            terms, counts = term_hashes(block.column("text").cast(pa.binary()).to_pylist())
            terms, ends = terms.view(np.int64), np.cumsum(counts)
            names, windows = [], []
            for name, n, end in zip(block.column("key").to_pylist(), counts, ends):
                own = terms[end - n:end].tolist()
                cut = [own[i:i + WINDOW] for i in range(max(1, n - WINDOW + 1))] if n else []
                names += [name] * len(cut)
                windows += cut
            yield pa.RecordBatch.from_arrays([pa.array(windows, pa.list_(pa.int64())),
                                              pa.array(names, pa.string())], ["terms", "item"])

    source = items.select(F.col(key).cast("string").alias("key"), F.col(text).cast("string").alias("text"))
    return (source.mapInArrow(run, "terms array<long>, item string")
            .groupBy("terms").agg(F.collect_set("item").alias("items")))


class _Queries:
    """A block of windows as arrays: terms by rising corpus frequency, with their offsets."""

    def __init__(self, rows: list):
        size = np.array([len(r.terms) for r in rows])
        self.size = size
        self.vocabulary, flat = np.unique(np.array([t for r in rows for t in r.terms], np.int64).view(np.uint64),
                                          return_inverse=True)
        self.term = np.full((len(rows), WINDOW), -1)
        self.term[np.arange(WINDOW) < size[:, None]] = flat
        self.offset = np.tile(np.arange(WINDOW), (len(rows), 1))
        self.names, item = np.unique([i for r in rows for i in r["items"]] or [""], return_inverse=True)
        self.item, self.item_end = item, np.cumsum([len(r["items"]) for r in rows])

    def rank(self, frequency: np.ndarray) -> None:
        """Put each window's rarest term first; drop no window."""
        known = np.where(self.term < 0, np.iinfo(np.int64).max, frequency[self.term])
        order = np.argsort(known, axis=1, kind="stable")
        self.term = np.take_along_axis(self.term, order, axis=1)
        self.offset = np.take_along_axis(self.offset, order, axis=1)


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Rows of the index one by one, so that a task never copies all its shards at once."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield batch.slice(row, 1).to_pylist()[0]


def _frequencies(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Occurrences of each vocabulary term in the whole corpus."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for row in _shards(batches):
            known, count = _lookup(np.frombuffer(row["terms"], np.uint64), vocabulary)
            sizes = np.diff(np.frombuffer(row["ends"], np.int32), prepend=0)
            total[known] += sizes[count[known]]
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    counts = index.select("terms", "ends").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    frequency = np.zeros(len(vocabulary), np.int64)
    for row in counts.collect():
        frequency[row.term] = row.n
    return frequency


def _lookup(terms: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether the shard has each vocabulary term, and where in its term list."""
    if not len(terms):
        return np.zeros(len(vocabulary), bool), np.zeros(len(vocabulary), np.int64)
    at = np.minimum(np.searchsorted(terms, vocabulary), len(terms) - 1)
    return terms[at] == vocabulary, at


def _intersect(q: _Queries, terms: np.ndarray, ends: np.ndarray,
               positions: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(window, start, exact) of all phrase and proximity matches of a shard, in steps."""
    known, at = _lookup(terms, q.vocabulary)
    begin = np.append(0, ends)
    lists = (np.repeat(np.arange(len(terms)), np.diff(begin)) << 32) | positions
    there = np.where(q.term < 0, True, known[q.term]).all(axis=1)
    windows = np.flatnonzero(there)
    sizes = (begin[at + 1] - begin[at])[q.term[windows, 0]]
    for part in np.split(windows, np.flatnonzero(np.diff(np.cumsum(sizes) // CANDIDATES_AT_ONCE)) + 1):
        rarest = at[q.term[part, 0]]
        n = begin[rarest + 1] - begin[rarest]
        window = np.repeat(part, n)
        nth = np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n)
        start = positions[np.repeat(begin[rarest], n) + nth].astype(np.int64) - q.offset[window, 0]
        exact = start >= 0
        for k in range(1, WINDOW):
            term = q.term[window, k]
            expected = start + q.offset[window, k]
            lowest = (at[term] << 32) + np.maximum(expected - SLACK, 0)
            found = np.minimum(np.searchsorted(lists, lowest), len(lists) - 1)
            near = (lists[found] >= lowest) & (lists[found] <= (at[term] << 32) + expected + SLACK)
            keep = (term < 0) | near
            window, start, exact = window[keep], start[keep], exact[keep]
            term, expected = term[keep], expected[keep]
            place = (at[term] << 32) + expected
            hit = lists[np.minimum(np.searchsorted(lists, place), len(lists) - 1)] == place
            exact = exact & ((term < 0) | hit)
        yield window, start, exact


def _runs(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by the given intervals."""
    order = np.argsort(start, kind="stable")
    start, upto = start[order], np.maximum.accumulate(end[order])
    new = np.append(True, start[1:] > upto[:-1])
    return start[new], upto[np.append(np.flatnonzero(new)[1:], len(start)) - 1]


def _matches(index: DataFrame, q: _Queries) -> DataFrame:
    """Hits of one block of windows: a row per document that has any."""
    def of_documents(window: np.ndarray, doc: np.ndarray) -> dict[int, list[str]]:
        sizes = np.diff(q.item_end, prepend=0)[window]
        nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        item = q.item[np.repeat(q.item_end[window] - sizes, sizes) + nth]
        pairs = np.unique(np.stack([np.repeat(doc, sizes), item]), axis=1)
        out: dict[int, list[str]] = {}
        for d, i in pairs.T.tolist():
            out.setdefault(d, []).append(str(q.names[i]))
        return out

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _shards(batches):
            terms, ends, positions = (np.frombuffer(row[c], t) for c, t in
                                      (("terms", np.uint64), ("ends", np.int32), ("positions", np.int32)))
            if not len(terms):
                continue
            found = [np.concatenate(x) for x in zip(*_intersect(q, terms, ends, positions))]
            window, start, exact = found
            counts = np.array(row["counts"])
            first = np.cumsum(counts) - counts + GAP * np.arange(len(counts))
            doc = np.searchsorted(first, np.maximum(start, 0) + SLACK * ~exact, "right") - 1
            near, slots = of_documents(window, doc), np.unique(doc).tolist()
            window, start, doc = window[exact], start[exact], doc[exact]
            items = of_documents(window, doc)
            begin, end = _runs(start, start + q.size[window]) if len(start) else (start, start)
            runs: dict[int, list[dict]] = {}
            for d, s, e in zip((np.searchsorted(first, begin, "right") - 1).tolist(), begin.tolist(), end.tolist()):
                runs.setdefault(d, []).append({"start": s, "end": e})
            yield pa.RecordBatch.from_arrays([
                pa.array([row["shard"]] * len(slots), pa.string()), pa.array(slots, pa.int32()),
                pa.array([runs.get(s, []) for s in slots],
                         pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                pa.array([items.get(s, []) for s in slots], pa.list_(pa.string())),
                pa.array([near.get(s, []) for s in slots], pa.list_(pa.string()))],
                ["shard", "slot", "runs", "items", "near"])

    return index.select("shard", "counts", "terms", "ends", "positions").mapInArrow(run, MATCH_SCHEMA)


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Benchmark phrases found in every document.

    Returns one row per input row: (key, n_words, n_hit, items, near_items).
    ``n_hit`` counts words inside exact occurrences of a window, ``items``
    lists the test items with such windows, ``near_items`` those with at least
    a proximity match. Words are runs of digits, letters and characters beyond
    ASCII, compared without the case of A-Z. Null texts have no words; items
    without an id count for hits and are not listed; repeated rows are
    reported each; empty tables give empty results or no hits.
    """
    index = build_index(docs, key, text)
    windows = store(test_windows(items, item_key, item_text), "test-windows")
    blocks = -(-windows.count() // WINDOWS_AT_ONCE)
    documents = (index.select("shard", F.posexplode(F.arrays_zip("keys", "counts")).alias("slot", "doc"))
                 .select("shard", "slot", F.col("doc.keys").alias("id"), F.col("doc.counts").cast("long").alias("n_words")))
    found = None
    for block in range(blocks):
        q = _Queries(windows.where(F.pmod(F.xxhash64("terms"), F.lit(blocks)) == block).collect())
        if not len(q.size):
            continue
        q.rank(_frequencies(index, q.vocabulary))
        part = _matches(index, q)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], MATCH_SCHEMA)
    covered = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("runs"))), F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, r: F.struct((a.n + F.greatest(F.lit(0), r.end - F.greatest(r.start, a.upto))).alias("n"),
                              F.greatest(a.upto, r.end).alias("upto")), lambda a: a.n.cast("long"))
    names = {c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("items", "near")}
    hits = found.groupBy("shard", "slot").agg(covered.alias("n_hit"), *names.values())
    none = F.array().cast("array<string>")
    return (documents.join(hits, ["shard", "slot"], "left")
            .select(F.col("id").alias(key), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", none).alias("items"), F.coalesce("near", none).alias("near_items")))


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark phrases in each document, with a digest of the items found."""
    found = contamination(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents without an exact benchmark phrase; every row is judged on its own.

    Documents that were just read from Parquet files are not stored again.
    """
    docs, row = located(docs)
    return without(docs, lambda: contamination(docs, items, row).where("n_hit > 0"), row)
