"""Remove passages that repeat across a corpus, exactly and at any size.

A byte is removed if it lies in a string of 100 bytes that also starts
earlier: in a document with a smaller key, or further up in the same one.

A suffix array of the whole corpus would answer this, but takes many times the
corpus' size on disk. This module sorts far fewer strings and derives the rest
from their order. In every 100-byte string one short gram is the anchor, the
one with the smallest hash, so equal strings have equal anchors. Strings with
the same anchor in a row form a segment, about 35 bytes apart from the next:

1. Segments are sorted by anchor gram and content, after each task has set
   aside those that repeat within its own texts. A segment that equals an
   earlier one is removed as a whole.
2. Of the others only those matter whose anchor gram occurs in a different
   segment too. Their single 100-byte strings are sorted, and all but the
   first of each are removed.

Both sorts are Spark's external ones. They are read as streams that hold one
row of the past, so a passage may repeat any number of times.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.llm.hashing import prefix_sums, span_hashes
from vendora.llm.shared import BLOCK_BYTES, passing_tables, read_corpus, release_shuffles, store, text_blocks

LENGTH = 100
GRAM = 32
GRAMS = LENGTH - GRAM + 1
#: A place packs a text's tag, the first string's start and the number of strings less one.
COUNT_BITS, TAG_SHIFT = 16, 47
POSITION_BITS = np.uint64(23)
NO_KEY = -(1 << 63)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def segments(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(gram, content, start, strings) of every segment; texts end at ``ends`` in ``data``."""
    if len(data) < LENGTH:
        return tuple(np.zeros((4, 0), np.int64))
    sums = prefix_sums(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(sums, at, at + GRAM)
    ranked = (grams >> POSITION_BITS << POSITION_BITS) | at.astype(np.uint64)
    anchor = (_sliding_min(ranked, GRAMS) & np.uint64((1 << 23) - 1)).astype(np.int64)
    room = np.repeat(ends, np.diff(ends, prepend=0))[:len(anchor)] - np.arange(len(anchor))
    start = np.flatnonzero(room >= LENGTH)
    if not len(start):
        return tuple(np.zeros((4, 0), np.int64))
    anchor = anchor[start]
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(start)) - 1
    content = span_hashes(sums, start[first], start[last] + LENGTH)
    return grams[anchor[first]].view(np.int64), content.view(np.int64), start[first], last - first + 1


def _text_parts(block: pa.RecordBatch) -> Iterator[tuple[list[int], list[int], list[int], list[bytes]]]:
    """Rows (key, tag, offset, bytes) of a block; long texts come in overlapping parts."""
    texts = block.column("text").cast(pa.binary()).to_pylist()
    rows = list(zip(block.column("key").to_pylist(), block.column("tag").to_pylist(), [0] * len(texts), texts))
    short = [row for row in rows if len(row[-1]) <= BLOCK_BYTES]
    if short:
        yield tuple(map(list, zip(*short)))
    for key, tag, _, text in rows:
        if len(text) > BLOCK_BYTES:
            for at in range(0, len(text) - LENGTH + 1, BLOCK_BYTES):
                yield [key], [tag], [at], [text[at:at + BLOCK_BYTES + LENGTH - 1]]


def _find_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        for keys, tags, offsets, texts in _text_parts(block):
            ends = np.cumsum([len(t) for t in texts])
            gram, content, start, strings = segments(np.frombuffer(b"".join(texts), np.uint8), ends)
            doc = np.searchsorted(ends, start, "right")
            start = start - np.append(0, ends)[doc] + np.array(offsets)[doc]
            key, tag = np.array(keys, np.int64)[doc], np.array(tags, np.int64)[doc] << TAG_SHIFT
            again = _repeated_here(content, key, tag | start)
            first, count = _joined(again, doc, start, strings)
            once = np.ones(len(start), bool)
            once[again] = False
            place = tag | (start << COUNT_BITS)
            # What is known to repeat needs no sorting; its content spreads it evenly.
            columns = [(gram[once], content[first]), (content[once], content[first]), (key[once], key[first]),
                       ((place + strings - 1)[once], place[first] + count - 1),
                       (np.zeros(once.sum(), bool), np.ones(len(first), bool))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns],
                                             ["gram", "content", "key", "place", "repeated"])


def _joined(rows: np.ndarray, doc: np.ndarray, start: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first row, strings) of each run of segments that follow each other in a text; runs fit in a place."""
    if not len(rows):
        return rows, rows
    one, two = rows[:-1], rows[1:]
    follows = (doc[one] == doc[two]) & (start[one] + strings[one] == start[two]) & (start[one] >> 15 == start[two] >> 15)
    new = np.flatnonzero(np.append(True, ~follows))
    last = rows[np.append(new[1:], len(rows)) - 1]
    return rows[new], start[last] + strings[last] - start[rows[new]]


def _repeated_here(content: np.ndarray, key: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Segments that equal an earlier one of the same block, in ascending order."""
    order = np.lexsort((start, key, content))
    same = [np.diff(x[order], prepend=x[order][:1] ^ 1) == 0 for x in (content, key, start)]
    return np.sort(order[same[0] & ~(same[1] & same[2])])


def _sieve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of segments sorted by (gram, content, key, place): repeated ones, and first ones whose gram has other contents."""
    before = np.zeros((4, 0), np.int64)
    #: The last first segment, which waits for its successor, and whether its gram had another content before.
    waiting, known = np.zeros((4, 0), np.int64), False
    for batch in batches:
        known_repeat = batch.column("repeated").to_numpy(zero_copy_only=False)
        rows = np.stack([c.to_numpy() for c in batch.columns[:4]])
        yield _places(rows[:, known_repeat], True)
        rows = rows[:, ~known_repeat]
        if not rows.shape[1]:
            continue
        both = np.concatenate([before, rows], axis=1)
        if not before.shape[1]:
            both = np.concatenate([rows[:, :1] ^ 1, rows], axis=1)
        same = both[:, 1:] == both[:, :-1]
        equal = same[0] & same[1]
        repeated = rows[:, equal & ~(same[2] & same[3])]
        first = np.concatenate([waiting, rows[:, ~equal]], axis=1)
        if first.shape[1]:
            shared = np.append(known, first[0, 1:] == first[0, :-1])
            found = first[:, :-1][:, shared[:-1] | shared[1:]]
            waiting, known = first[:, -1:], bool(shared[-1])
            yield _places(found, False)
        yield _places(repeated, True)
        before = rows[:, -1:]
    if known:
        yield _places(waiting, False)


def _places(rows: np.ndarray, repeated: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows[-2]), pa.array(rows[-1]), pa.array(np.full(rows.shape[1], repeated))],
                                      ["key", "place", "repeated"])


def _find_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of every 100-byte string of the given segments."""
    for block in text_blocks(batches, "text"):
        for key, tag, text, places in zip(*(block.column(c).to_pylist() for c in ("key", "tag", "text", "places"))):
            place = np.array(places)
            count = (place & ((1 << COUNT_BITS) - 1)) + 1
            first = (place >> COUNT_BITS) & ((1 << TAG_SHIFT - COUNT_BITS) - 1)
            start = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            low = int(start.min())
            sums = prefix_sums(np.frombuffer(text, np.uint8)[low:int(start.max()) + LENGTH])
            found = span_hashes(sums, start - low, start - low + LENGTH).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(start), key)),
                                              pa.array((tag << TAG_SHIFT) | (start << COUNT_BITS))],
                                             ["content", "key", "place"])


def _later_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of strings sorted by (content, key, place), all but the first of each content."""
    before = None
    for batch in batches:
        if batch.num_rows:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            both = np.concatenate([rows[:, :1] ^ 1 if before is None else before, rows], axis=1)
            same = both[:, 1:] == both[:, :-1]
            yield _places(rows[:, same[0] & ~(same[1] & same[2])], True)
            before = rows[:, -1:]


def _covered(places: list[int] | None, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal removed runs (start, end) of a text."""
    place = np.sort(np.array(places or [], np.int64) & ((1 << TAG_SHIFT) - 1))
    start = place >> COUNT_BITS
    end = np.minimum(np.maximum.accumulate(start + (place & ((1 << COUNT_BITS) - 1)) + LENGTH), size)
    new = np.flatnonzero(np.append(True, start[1:] > end[:-1])) if len(start) else start
    return start[new], end[np.append(new[1:], len(start)) - 1] if len(start) else end


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        rows = []
        for name, text, places in zip(*(block.column(c).to_pylist() for c in ("name", "text", "places"))):
            start, end = _covered(places, len(text))
            kept = b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(text)]))
            rows.append((name, len(text), len(text) - len(kept), len(start), kept))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                         ["key", "n_bytes", "n_removed", "n_spans", "kept"])


def _by_text(places: DataFrame) -> DataFrame:
    """All places of each text in one row."""
    return (places.groupBy("key", F.shiftright("place", TAG_SHIFT).alias("tag"))
            .agg(F.collect_list("place").alias("places")))


def _told_apart(texts: DataFrame) -> DataFrame:
    """``texts`` (name, key, text) with a ``tag``, so that different texts never share key and tag.

    A few bits of a hash tell the texts of one key apart, unless many rows
    repeat a key or have none. Then all texts are numbered instead, in the
    order of their keys and hashes, and the numbers are their keys.
    """
    hashes = [F.xxhash64("text").alias("h1"), F.xxhash64("text", F.lit(1)).alias("h2")]
    tag = F.pmod(F.col("h1"), F.lit(1 << 15))
    known = texts.select("key", *hashes)
    shared = known.groupBy("key", tag.alias("tag")).agg(F.min("h2").alias("least"), F.max("h2").alias("most")).where("least < most")
    if shared.isEmpty():
        return texts.withColumn("tag", F.pmod(F.xxhash64("text"), F.lit(1 << 15)))
    order = ["key", "h1", "h2"]
    numbers = store(known.distinct().orderBy(*order).withColumn("number", F.monotonically_increasing_id()), "text-numbers")
    return store(texts.select("*", *hashes).join(numbers, order)
                 .select("name", F.col("number").alias("key"), "text", F.lit(0).cast("long").alias("tag")), "numbered-texts")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row without the bytes that repeat an earlier 100-byte string.

    Returns (key, n_bytes, n_removed, n_spans, kept): sizes in UTF-8 bytes, the
    number of maximal removed runs, and the remaining bytes. Null texts count as
    empty; a null key comes before all others; rows with equal key and text
    count as one document and are all kept alike; different texts of one key
    are ordered by a hash. An empty table gives an empty result.
    """
    content: Column = F.coalesce(F.col(text), F.lit("")).cast("binary")
    name = F.col(key).cast("long")
    texts = _told_apart(docs.select(name.alias("name"), F.coalesce(name, F.lit(NO_KEY)).alias("key"), content.alias("text")))
    order = ["gram", "content", "key", "place"]
    with passing_tables(docs.sparkSession):
        found = store(texts.mapInArrow(_find_segments, "gram long, content long, key long, place long, repeated boolean")
                      .repartition("gram").sortWithinPartitions(*order)
                      .mapInArrow(_sieve, "key long, place long, repeated boolean"), "repeated-segments")
        release_shuffles(docs.sparkSession)
        strings = texts.join(_by_text(found.where("not repeated")), ["key", "tag"])
        later = (strings.mapInArrow(_find_strings, "content long, key long, place long")
                 .repartition("content").sortWithinPartitions("content", "key", "place")
                 .mapInArrow(_later_strings, "key long, place long, repeated boolean"))
        places = store(_by_text(found.where("repeated").unionByName(later)), "repeated-places", lasting=True)
    del strings, later
    release_shuffles(docs.sparkSession)
    return (texts.join(places, ["key", "tag"], "left")
            .mapInArrow(_cut, "key long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("key", key))


def remove_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without repeated passages: sizes and a digest."""
    cut = remove_repeats(read_corpus(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

