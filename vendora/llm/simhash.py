"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint sums up the hashes of its word shingles; near
copies get fingerprints that differ in few bits. Pairs are found with an
inverted index over byte positions: fingerprints that differ in at most three
bits differ in at most three of their eight bytes, so at least five
positional bytes are equal. One list per single byte would hold a 256th of
the corpus, so an entry is a triple of positional bytes from one half of the
fingerprint; of any five equal bytes, three lie in one half, and every pair
that qualifies meets in a list. There the equal bytes of each pair are
tallied, pairs under the guaranteed count are dropped and the rest verified
bit by bit.

Exact copies share a fingerprint and enter the index once. A long list is cut
into blocks and every pair of blocks is compared on its own, and each
comparison returns a spanning forest of its links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.llm.components import connected_components
from vendora.llm.shared import located, read_corpus, store, text_blocks, whole_groups, without

#: A-Z to a-z, and every ASCII white-space character to a blank.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz     ")
#: Fingerprints of one index list that are compared with each other in one step.
LIST_BLOCK = 2048
WORDS_AT_ONCE = 1 << 20
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def _words(text: bytes, size: int = WORDS_AT_ONCE) -> Iterator[list[bytes]]:
    """The words of a text in lists, cut at blanks so that none is split."""
    text = text.translate(FOLD)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + 8 * size)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def fingerprint(text: bytes, width: int = 3) -> int:
    """SimHash of the text's ``width``-word shingles (UTF-8), 0 without words."""
    ones, total, tail = np.zeros((8, 8), np.int64), 0, []
    for words in _words(text):
        words = tail + words
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
        tail = words[-width + 1:] if width > 1 else []
        lanes = hashes.astype(">u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        ones += np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ BITS
        total += len(hashes)
    if total == 0:
        return xxhash.xxh64_intdigest(b" ".join(tail), 42) if tail else 0
    return int.from_bytes(np.packbits(2 * ones.ravel() > total).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fp) per row; fp is the fingerprint as a signed long. Null text counts as empty."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            texts = block.column("text").cast(pa.binary()).to_pylist()
            found = np.array([fingerprint(t or b"", width) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(found.view(np.int64))], ["key", "fp"])

    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(run, "key long, fp long")


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the sets of ``a`` and ``b``, element by element."""
    while True:
        left, right = label[a], label[b]
        apart = left != right
        if not apart.any():
            return label
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(label, np.maximum(left, right), np.minimum(left, right))
        while True:
            shorter = label[label]
            if np.array_equal(shorter, label):
                break
            label = shorter


def link_lists(group: np.ndarray, fp: np.ndarray, max_bits: int, min_bytes: int) -> np.ndarray:
    """Per row, the first row of its linked set within its list.

    ``group`` numbers the lists in ascending order. Row i is compared with row
    i + 1, then i + 2, and so on while the list lasts, for all lists at once.
    """
    label = np.arange(len(fp))
    rows, step = label.copy(), 0
    while True:
        step += 1
        rows = rows[rows + step < len(fp)]
        rows = rows[group[rows] == group[rows + step]]
        if not len(rows):
            return label
        differ = fp[rows] ^ fp[rows + step]
        tally = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = (tally >= min_bytes) & (np.bitwise_count(differ) <= max_bits)
        if near.any():
            label = _merge(label, rows[near], rows[near] + step)


def _link_batches(max_bits: int, min_bytes: int):
    keys = ["entry", "bytes", "left", "right"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            parts = [table[k].to_numpy() for k in keys]
            new = np.any([np.diff(p, prepend=p[:1]) != 0 for p in parts], axis=0)
            node = table["node"].to_numpy()
            root = link_lists(np.cumsum(new), table["fp"].to_numpy().view(np.uint64), max_bits, min_bytes)
            moved = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[root[moved]])], ["a", "b"])
    return run


def near_links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` (at most 3) bits.

    ``distinct`` holds (node, fp), one row per fingerprint. The links span the
    same components as all qualifying pairs would.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("triples of positional bytes guarantee matches up to 3 differing bits only")
    triples = [t for half in (range(4), range(4, 8)) for t in combinations(half, 3)]
    masks = [int(np.uint64(sum(0xFF << 8 * i for i in t)).view(np.int64)) for t in triples]
    entries = F.explode(F.array(*[F.struct(F.lit(i).cast("int").alias("entry"),
                                           F.col("fp").bitwiseAND(F.lit(m).cast("long")).alias("bytes"))
                                  for i, m in enumerate(masks)]))
    postings = distinct.select("node", "fp", entries.alias("e")).select("node", "fp", "e.*")
    sizes = postings.groupBy("entry", "bytes").agg(F.count("*").alias("n")).where("n > 1")
    block = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    cells = (postings.join(sizes, ["entry", "bytes"])
             .withColumn("blocks", F.ceil(F.col("n") / LIST_BLOCK))
             .withColumn("own", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))))
             .select("entry", "bytes", F.least("own", "other").alias("left"),
                     F.greatest("own", "other").alias("right"), "node", "fp"))
    order = ["entry", "bytes", "left", "right"]
    return (cells.repartition(*order).sortWithinPartitions(*order)
            .mapInArrow(_link_batches(max_bits, 8 - max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and duplicate group of every row.

    Returns (key, fingerprint, component_id): 16 hex digits, and the smallest
    key that is reachable over links of at most ``max_bits`` differing bits.
    Null text counts as empty, and all texts without words share fingerprint
    zero. Every input row has its row in the result; groups that share their
    smallest key count as one. A null key is kept and its component is the
    group's smallest other key (null if there is none). An empty table gives an
    empty result.
    """
    fps = store(fingerprints(docs, width, key, text), "fingerprints")
    nodes = fps.groupBy("fp").agg(F.min("key").alias("node"))
    known = store(nodes, "fingerprint-nodes")
    groups = connected_components(near_links(known.where("node is not null"), max_bits))
    of_fp = (known.join(groups, known.node == groups.node, "left")
             .select("fp", F.coalesce("component", known.node).alias("component_id")))
    return (fps.join(of_fp, "fp")
            .select(F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"))


def drop_near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one row of each near-duplicate group, one with the group's smallest doc_id.

    A row without a doc_id stays only if no row of its group has one.
    """
    docs, row = located(docs)

    def copies() -> DataFrame:
        groups = store(near_duplicates(docs, width, max_bits, row).select(row, "component_id"), "near-duplicates")
        rank = F.struct(F.col("doc_id").isNull(), "doc_id", row)
        kept = (groups.join(docs.select(row, "doc_id"), row).groupBy("component_id").agg(F.min(rank).alias("first"))
                .select(F.col(f"first.{row}").alias(row)))
        return groups.join(kept, row, "left_anti")

    return without(docs, copies, row)
