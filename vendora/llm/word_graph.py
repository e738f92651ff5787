"""Remove word sequences that repeat across a corpus, with a de Bruijn graph.

Every window of 20 words is an edge of the graph, from its first 19 words to
its last 19. A word is removed if it lies in a window that also starts earlier:
in a text with a smaller key, or further up in the same one.

1. *Edges.* Edges next to each other that share their rarest 8-word gram
   travel as one row, packed, and rows meet by gram. Of rows with equal edges
   the first is the source of the others. Where a gram has different rows,
   single edges are sorted to find each edge's first occurrence, its source.
2. *Compaction.* An occurrence and its source run side by side. Where one edge
   enters a node and one leaves it, the node vanishes; starts of the remaining
   paths are joined with their ends. A passage of any length is then one row.
3. *Verification.* Both places of each path are hashed again as a whole, with
   their words. Paths whose hashes differ are taken out.

Edges that repeat within a block of texts are reduced to paths before they are
shuffled, and sorted rows are read as streams, so an edge may occur any number
of times. Texts are shuffled once, to meet their paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendora.llm.hashing import mix, prefix_sums, span_hashes
from vendora.llm.shared import read_corpus, release_shuffles, store, text_blocks

WINDOW = 20
GRAM = 8
#: Bytes kept of an edge's hash; its gram has a whole hash of its own.
EDGE_BYTES = 6
#: Words and bytes looked at in one step, and the longest word that is hashed together with others.
WORDS_AT_ONCE = 1 << 17
BYTES_AT_ONCE = 1 << 18
LONG_WORD = 1 << 16
NO_KEY = -(1 << 63)
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
PLACE = ["key", "tag", "at"]
SOURCE = ["source_key", "source_tag", "source_at"]
PATH = [*PLACE, "n", *SOURCE]
PATH_SCHEMA = ", ".join(f"{c} long" for c in PATH)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and the byte after its last."""
    edges = np.flatnonzero(np.diff(~SPACE[data], prepend=False, append=False))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of every word; memory beyond the result is bounded, however long the text."""
    out = np.zeros(len(start), np.uint64)
    long = end - start > LONG_WORD
    for i in np.flatnonzero(long):
        out[i] = xxhash.xxh64_intdigest(data[start[i]:end[i]])
    short = np.flatnonzero(~long)
    parts = np.searchsorted(start[short], np.arange(0, len(data), BYTES_AT_ONCE)[1:])
    for rows in np.split(short, np.unique(parts)):
        # Words between long ones are hashed one by one with their neighbours, never across a long word.
        for run in np.split(rows, np.flatnonzero(np.diff(rows) > 1) + 1):
            if len(run):
                low = start[run[0]]
                sums = prefix_sums(data[low:end[run[-1]]])
                out[run] = span_hashes(sums, start[run] - low, end[run] - low)
    return out


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(values, width).min(axis=1)


def _window_hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(edge hash, gram hash, place of the gram) of every window in a run of words."""
    at = np.arange(len(words) - GRAM + 1)
    sums = prefix_sums(np.arange(len(words)), words)
    grams = span_hashes(sums, at, at + GRAM)
    low = np.uint64(WORDS_AT_ONCE * 8 - 1)
    anchor = (_sliding_min((grams & ~low) | at.astype(np.uint64), WINDOW - GRAM + 1) & low).astype(np.int64)
    at = at[:len(anchor)]
    return span_hashes(sums, at, at + WINDOW), grams[anchor], anchor


def _runs(*steps: np.ndarray) -> np.ndarray:
    """First index of each run: where any of the arrays, which are constant along a run, changes."""
    if not len(steps[0]):
        return np.zeros(0, np.int64)
    new = np.zeros(len(steps[0]), bool)
    new[0] = True
    for values in steps:
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _text_edges(keys, tags, texts) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, at, edge, gram, anchor) of the windows of some texts, in steps of bounded size."""
    data = np.frombuffer(b" ".join(texts), np.uint8)
    start, end = word_bounds(data)
    words = word_hashes(data, start, end)
    stops = np.searchsorted(start, np.cumsum([len(t) + 1 for t in texts]))
    text = np.repeat(np.arange(len(texts)), np.diff(stops, prepend=0))
    first = np.append(0, stops)[:-1]
    for low in range(0, max(len(words) - WINDOW + 1, 0), WORDS_AT_ONCE):
        edge, gram, anchor = _window_hashes(words[low:low + WORDS_AT_ONCE + WINDOW - 1])
        at = np.arange(low, low + len(edge))
        inside = text[at] == text[at + WINDOW - 1]
        at = at[inside]
        yield text[at], at - first[text[at]], edge[inside], gram[inside], anchor[inside]


def _packed(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """The low bytes of edge hashes, one binary value for each run."""
    data = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :EDGE_BYTES])
    offsets = (np.append(first, len(values)) * EDGE_BYTES).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _longs(columns: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    return {name: pa.array(np.asarray(values).astype(np.int64, copy=False)) for name, values in columns.items()}


def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed edges (n = 0) and the paths that repeat within a block (n > 0)."""
    for block in text_blocks(batches, "text"):
        # In order of (key, tag), each text once: a later index is a later place.
        rows = sorted({(k, t): x or b"" for k, t, x in zip(*(block.column(c).to_pylist() for c in ("key", "tag", "text")))}
                      .items())
        keys, tags = (np.array([place[i] for place, _ in rows], np.int64) for i in (0, 1))
        for text, at, edge, gram, anchor in _text_edges(keys, tags, [x for _, x in rows]):
            if not len(text):
                continue
            _, index, inverse = np.unique(edge, return_index=True, return_inverse=True)
            source = index[inverse]
            here = np.arange(len(edge))
            again = np.flatnonzero(source != here)
            s = source[again]
            first = _runs(text[again], text[s], again - np.arange(len(again)), s - again)
            place = again[first]
            # Paths need not meet; an own value for each place spreads them evenly.
            spread = mix(edge[place] + mix(keys[text[place]].view(np.uint64)) + place.astype(np.uint64))
            yield pa.RecordBatch.from_pydict(_longs({
                "gram": spread.view(np.int64), "key": keys[text[place]], "tag": tags[text[place]], "at": at[place],
                "n": np.diff(np.append(first, len(again))), "source_key": keys[text[s[first]]],
                "source_tag": tags[text[s[first]]], "source_at": at[s[first]],
            }) | {"edges": pa.nulls(len(first), pa.binary())})
            once = np.flatnonzero(source == here)
            first = _runs(text[once], anchor[once], once - np.arange(len(once)))
            place = once[first]
            none = np.zeros(len(first), np.int64)
            yield pa.RecordBatch.from_pydict(_longs({
                "gram": gram[place].view(np.int64), "key": keys[text[place]], "tag": tags[text[place]], "at": at[place],
                "n": none, "source_key": none, "source_tag": none, "source_at": none,
            }) | {"edges": _packed(edge[once], first)})


def _firsts(rows: pa.Table, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """First row of each run of equal rows, which of the others lie elsewhere, and their places with the first as source."""
    first = _runs(*same)
    places = np.stack([rows[c].to_numpy() for c in PLACE])
    of = places[:, np.repeat(first, np.diff(np.append(first, rows.num_rows)))]
    later = (places != of).any(axis=0)
    return first, later, dict(zip([*PLACE, *SOURCE], [*places[:, later], *of[:, later]]))


def _single_edges(rows: pa.Table) -> pa.RecordBatch:
    packed = rows["edges"].to_pylist()
    count = np.array([len(b) // EDGE_BYTES for b in packed], np.int64)
    row = np.repeat(np.arange(len(count)), count)
    wide = np.zeros((len(row), 8), np.uint8)
    wide[:, :EDGE_BYTES] = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, EDGE_BYTES)
    edge = mix(rows["gram"].to_numpy().view(np.uint64)[row] ^ mix(wide.view("<u8").ravel()))
    columns = {c: rows[c].to_numpy()[row] for c in PATH}
    columns["at"] = columns["at"] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    return pa.RecordBatch.from_pydict(_longs({"edge": edge.view(np.int64), **columns}))


def shared_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (gram, edges, place) become paths, where all edges occur earlier, or single edges.

    Only the first row with certain edges is taken apart, and only if its gram has other edges too.
    """
    held, known = None, False
    for batch in batches:
        n = batch.column("n").to_numpy()
        found = batch.filter(pa.array(n > 0))
        yield pa.RecordBatch.from_arrays([found.column(c) for c in ("gram", *PATH)], ["edge", *PATH])
        batch = batch.filter(pa.array(n == 0))
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        gram, edges = rows["gram"].to_numpy(), rows["edges"].chunk(0)
        differs = pc.not_equal(edges[1:], edges[:-1]).to_numpy(zero_copy_only=False)
        first, later, places = _firsts(rows, gram, np.cumsum(np.append(False, differs)))
        size = pc.binary_length(edges).to_numpy()[later] // EDGE_BYTES
        yield pa.RecordBatch.from_pydict(_longs({"edge": gram[later], **{c: places.get(c, size) for c in PATH}}))
        same = gram[first[1:]] == gram[first[:-1]]
        before = np.append(known, same)
        shared = (before | np.append(same, False))[:-1]
        yield _single_edges(rows.take(pa.array(first[:-1][shared])))
        held, known = rows.slice(first[-1], 1).to_batches()[0], bool(before[-1])
    if known:
        yield _single_edges(pa.Table.from_batches([held]))


def later_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of single edges sorted by (edge, place), all but each one's first place, with that place as the source."""
    held = None
    for batch in batches:
        n = batch.column("n").to_numpy()
        yield batch.filter(pa.array(n > 0)).select(PATH)
        batch = batch.filter(pa.array(n == 0))
        if batch.num_rows:
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            first, later, places = _firsts(rows, rows["edge"].to_numpy())
            yield pa.RecordBatch.from_pydict(_longs({c: places.get(c, np.ones(later.sum())) for c in PATH}))
            held = rows.slice(first[-1], 1).to_batches()[0]


def compact(paths: DataFrame) -> DataFrame:
    """Join paths that touch, in text and source alike, to the longest ones.

    Along a line (a text, a source and the distance between both), a node that
    as many paths enter as leave vanishes. What remains are starts and ends in
    turn, so the first start belongs to the first end, and so on.
    """
    line = ["key", "tag", "source_key", "source_tag", "shift"]
    ends = F.inline(F.array(F.struct(F.col("at").alias("node"), F.lit(1).alias("degree")),
                            F.struct((F.col("at") + F.col("n")).alias("node"), F.lit(-1).alias("degree"))))
    along = Window.partitionBy(*line).orderBy("node")
    nodes = (paths.withColumn("shift", F.col("source_at") - F.col("at")).repartition("key", "tag").select(*line, ends)
             .groupBy(*line, "node").agg(F.sum("degree").alias("degree")).where("degree != 0")
             .withColumn("open", F.sum("degree").over(along)).where("open = 0 or open = degree")
             .withColumn("rank", F.row_number().over(along)))
    nodes = store(nodes, "path-ends")
    start = nodes.where("open > 0").select(*line, F.expr("(rank + 1) div 2").alias("rank"), F.col("node").alias("at"))
    end = nodes.where("open = 0").select(*line, F.expr("rank div 2").alias("rank"), F.col("node").alias("end"))
    return start.join(end, [*line, "rank"]).select(
        *PLACE, (F.col("end") - F.col("at")).alias("n"), "source_key", "source_tag",
        (F.col("at") + F.col("shift")).alias("source_at"))


def repeated_paths(texts: DataFrame) -> DataFrame:
    """(key, tag, at, n, source_key, source_tag, source_at) of every path of ``n`` edges that occurs earlier.

    ``texts`` has the columns key, tag and text; places count words from 0.
    """
    found = (texts.mapInArrow(find_edges, f"gram long, {PATH_SCHEMA}, edges binary")
             .repartition("gram").sortWithinPartitions("gram", "edges", *PLACE)
             .mapInArrow(shared_edges, f"edge long, {PATH_SCHEMA}")
             .sortWithinPartitions("edge", *PLACE).mapInArrow(later_edges, PATH_SCHEMA))
    return store(compact(found), "paths")


def _kept_digest(text: bytes, start: np.ndarray, end: np.ndarray, kept: np.ndarray) -> str:
    """SHA-256 of the kept words, joined by one space."""
    digest, gap = hashlib.sha256(), b""
    first = _runs(kept, np.arange(len(kept)) // WORDS_AT_ONCE)
    for low, high in zip(first, np.append(first[1:], len(kept))):
        if kept[low]:
            digest.update(gap + b" ".join(text[start[low]:end[high - 1]].split()))
            gap = b" "
    return digest.hexdigest()


def cut_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the marked places of each text and hash all its places."""
    for block in text_blocks(batches, "text"):
        out = []
        for key, tag, text, places in zip(*(c.to_pylist() for c in block.columns)):
            text = text or b""
            data = np.frombuffer(text, np.uint8)
            start, end = word_bounds(data)
            kept = np.ones(len(start), bool)
            hashed = []
            if places:
                at, n, cut = (np.array([p[c] for p in places], np.int64) for c in ("at", "n", "cut"))
                for low, high in zip(at[cut > 0], (at + n)[cut > 0]):
                    kept[low:high + WINDOW - 1] = False
                sums = prefix_sums(np.arange(len(start)), mix(word_hashes(data, start, end)))
                found = span_hashes(sums, at, at + n + WINDOW - 1).view(np.int64)
                hashed = [{"at": a, "n": b, "digest": d} for a, b, d in zip(at.tolist(), n.tolist(), found.tolist())]
            out.append({"key": key, "tag": tag, "n_words": len(start), "n_removed": int((~kept).sum()),
                        "kept_sha256": _kept_digest(text, start, end, kept), "places": hashed})
        yield pa.RecordBatch.from_pylist(out, CUT_ARROW)


CUT_SCHEMA = ("key long, tag long, n_words long, n_removed long, kept_sha256 string, "
              "places array<struct<at: long, n: long, digest: long>>")
CUT_ARROW = pa.schema([*((c, pa.int64()) for c in ("key", "tag", "n_words", "n_removed")), ("kept_sha256", pa.string()),
                       ("places", pa.list_(pa.struct([(c, pa.int64()) for c in ("at", "n", "digest")])))])


def _cut(texts: DataFrame, paths: DataFrame) -> DataFrame:
    places = (paths.select(*PLACE, "n", F.lit(1).alias("cut"))
              .union(paths.select(*SOURCE, "n", F.lit(0).alias("cut")))
              .groupBy(*PLACE, "n").agg(F.max("cut").alias("cut"))
              .groupBy("key", "tag").agg(F.collect_list(F.struct("at", "n", "cut")).alias("places")))
    return store(texts.join(places, ["key", "tag"], "left").select("key", "tag", "text", "places")
                 .mapInArrow(cut_texts, CUT_SCHEMA), "cut-texts")


def _differing(paths: DataFrame, cut: DataFrame) -> DataFrame:
    """Paths whose words are not those of their source."""
    hashed = cut.select("key", "tag", F.inline("places"))
    source = hashed.toDF("source_key", "source_tag", "source_at", "n", "source_digest")
    return paths.join(hashed, [*PLACE, "n"]).join(source, [*SOURCE, "n"]).where("digest != source_digest").select(*PATH)


def addressed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, tag, text) of all rows; the tag is a hash of the text if any key repeats, and else 0."""
    number, value = F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)), F.col(text).cast("string")
    unique = docs.groupBy(number.alias("key")).count().where("count > 1").isEmpty()
    tag = F.lit(0).cast("long") if unique else F.xxhash64(value)
    return docs.select(number.alias("key"), tag.alias("tag"), value.cast("binary").alias("text"))


def remove_repeated_words(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_removed, kept_sha256) of every row, after removal of all that occurs earlier.

    Words are separated by ASCII white space and compared as they are;
    ``kept_sha256`` is that of the kept words, joined by one space. Null texts
    have no words, and texts of fewer than 20 words lose none. Null keys come
    first. Texts with the same key are in order of their hash, and rows that
    are equal in both count as one text, so each has the same result. An empty
    table gives an empty result; other columns don't matter.
    """
    texts = addressed(docs, key, text)
    paths = repeated_paths(texts)
    release_shuffles(docs.sparkSession)
    while True:
        cut = _cut(texts, paths)
        wrong = store(_differing(paths, cut), "wrong-paths")
        if wrong.isEmpty():
            return cut.select(F.nullif("key", F.lit(NO_KEY)).alias(key), "n_words", "n_removed", "kept_sha256")
        paths = paths.join(wrong, PATH, "left_anti")


def repeated_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the word sequences that occurred before."""
    return remove_repeated_words(read_corpus(spark, data_dir, "documents"))
