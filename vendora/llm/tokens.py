"""Tokenized documents in compressed binary blocks.

A folder holds the codebook (one code length per token id) and the blocks.
Ids are coded with canonical Huffman codes of limited length, built from the
counts of the whole corpus. A block is an independent run of documents in
ascending order: their keys and token counts, the coded bits, and the bit
offset of every 256th token, from which a table decodes all stretches side by
side. Blocks are rows of Parquet files, so Spark's writer commits them, a task
that is run again leaves nothing half-written, and readers fetch single blocks
from any store.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from vendora.llm.hashing import prefix_sums, span_hashes
from vendora.llm.huffman import STRETCH, Code, code_lengths
from vendora.llm.shared import new_folder, passing_tables, read_corpus, store, text_blocks, tokenizer_path

#: Words whose ids a Python worker remembers; it starts afresh beyond that.
REMEMBERED_WORDS = 1 << 20
WORDS_AT_ONCE = 200
#: Plain words are small letters with marks after them.
LETTERS = string.ascii_lowercase + "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7)
MARKS = re.escape(string.punctuation)
PLAIN = f"^[{LETTERS}]+[{MARKS}]*$"
BLOCK_BYTES = 4 << 20
BLOCK_SCHEMA = ("shard int, first_token long, keys array<long>, counts array<long>, "
                "offsets binary, bits binary")


def _word_hashes(words: pa.StringArray) -> np.ndarray:
    if not len(words):
        return np.zeros(0, np.uint64)
    _, ends, data = words.buffers()
    ends = np.frombuffer(ends, np.int32)[words.offset:words.offset + len(words) + 1]
    sums = prefix_sums(np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]])
    return span_hashes(sums, ends[:-1] - ends[0], ends[1:] - ends[0])


def _joined(words: pa.StringArray) -> pa.StringArray:
    """Texts of `WORDS_AT_ONCE` words each, joined by blanks."""
    ends = np.append(np.arange(0, len(words), WORDS_AT_ONCE), len(words)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), words), " ")


class WordEncoder:
    """Ids of texts for vocabularies that drop white space and never join words across it.

    Each new word is encoded once by the tokenizer and then remembered, as a
    corpus repeats most of its words. Words are kept in an Arrow array, which takes
    a tenth of the memory of Python objects, and found by their sorted hashes.
    """

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        normalizer = self.tokenizer.normalizer
        capitals = string.ascii_uppercase
        self.ignores_case = normalizer is not None and normalizer.normalize_str(capitals) == capitals.lower()
        self.plain = self._plain_tokenizer(file)
        #: Added tokens are matched before case is folded, so words that hold one in any case stay as they are.
        self.added = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.forget()

    def _plain_tokenizer(self, file: str) -> Tokenizer | None:
        """The same vocabulary without the steps that leave plain words as they are, which take most of the time.

        None if they do change such words, or if ids do not tell where a word ends.
        """
        tokenizer, characters = Tokenizer.from_file(file), LETTERS + string.punctuation
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        normalizer, splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        if not suffix or splitter is None or normalizer is not None and normalizer.normalize_str(characters) != characters:
            return None
        if any(re.fullmatch(f"[{LETTERS}]*[{MARKS}]*", t.content) for t in tokenizer.get_added_tokens_decoder().values()):
            return None
        tokenizer.normalizer = None
        tokenizer.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        split = tokenizer.pre_tokenizer.pre_tokenize_str(f"{LETTERS} {string.punctuation}")
        if [piece for piece, _ in split] != [piece for piece, _ in splitter.pre_tokenize_str(characters)]:
            return None
        vocabulary = tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        return tokenizer

    def forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.hashes, self.order = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _encode_plain(self, words: pa.StringArray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """As `_encode_new`, for words that match `PLAIN`."""
        ids, sizes = [], []
        texts = pc.replace_substring_regex(_joined(words), f"([{LETTERS}])([{MARKS}])", r"\1 \2").to_pylist()
        pieces = 1 + pc.match_substring_regex(words, f"[{MARKS}]$").to_numpy(zero_copy_only=False)
        for at, text in zip(range(0, len(words), WORDS_AT_ONCE), texts):
            found, = self.plain.encode_batch_fast([text], add_special_tokens=False)
            ids.append(np.array(found.ids, np.uint32))
            ends = np.flatnonzero(self.closes[ids[-1]]) + 1
            sizes.append(np.diff(ends[np.cumsum(pieces[at:at + WORDS_AT_ONCE]) - 1], prepend=0))
        return ids, sizes

    def _encode_new(self, words: pa.StringArray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of the words in a row, and how many each has, in lists of arrays."""
        ids, sizes = [], []
        lengths = pc.utf8_length(words).to_numpy() + 1
        for at, text in zip(range(0, len(words), WORDS_AT_ONCE), _joined(words).to_pylist()):
            found = self.tokenizer.encode(text, add_special_tokens=False)
            starts = np.array([start for start, _ in found.offsets], np.int64)
            upto = np.searchsorted(starts, np.cumsum(lengths[at:at + WORDS_AT_ONCE]))
            ids.append(np.array(found.ids, np.uint32))
            sizes.append(np.diff(upto, prepend=0))
        return ids, sizes

    def _learn(self, plain: pa.StringArray, others: pa.StringArray) -> None:
        words = pa.concat_arrays([plain, others])
        (ids, sizes), (more_ids, more_sizes) = self._encode_plain(plain), self._encode_new(others)
        hashes = _word_hashes(words)
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.order = np.insert(self.order, at, order + len(self.words))
        self.words = pa.concat_arrays([self.words, words])
        self.ids = np.concatenate([self.ids, *ids, *more_ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate([*sizes, *more_sizes]))])

    def _places(self, words: pa.StringArray) -> np.ndarray:
        """Where each word is remembered; unknown ones are learned first."""
        found = self._known(words)
        new = words.filter(pa.array(found < 0)).dictionary_encode()
        if len(self.words) + len(new.dictionary) > REMEMBERED_WORDS:
            self.forget()
            found, new = np.full(len(words), -1), words.dictionary_encode()
        if len(new):
            plain = np.zeros(len(new.dictionary), bool)
            if self.plain:
                plain = pc.match_substring_regex(new.dictionary, PLAIN).to_numpy(zero_copy_only=False)
            place = len(self.words) + np.where(plain, np.cumsum(plain) - 1, plain.sum() + np.cumsum(~plain) - 1)
            self._learn(new.dictionary.filter(pa.array(plain)), new.dictionary.filter(pa.array(~plain)))
            found[found < 0] = place[new.indices.to_numpy()]
        return found

    def _known(self, words: pa.StringArray) -> np.ndarray:
        """Where each word is remembered, or -1."""
        if not len(self.words) or not len(words):
            return np.full(len(words), -1)
        hashes = _word_hashes(words)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        found = np.where(self.hashes[at] == hashes, self.order[at], -1)
        # Different words may share a hash.
        same = pc.equal(self.words.take(pa.array(np.maximum(found, 0))), words).to_numpy(zero_copy_only=False)
        return np.where(same, found, -1)

    def encode(self, texts: pa.StringArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by ``end_id``, and their counts."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary
        # Only for ASCII words, as other letters may join with an accent in one case alone.
        if self.ignores_case:
            folded = pc.string_is_ascii(distinct)
            if self.added:
                folded = pc.and_not(folded, pc.match_substring_regex(distinct, self.added, ignore_case=True))
            distinct = pc.if_else(folded, pc.ascii_lower(distinct), distinct)
        index = self._places(distinct)[words.indices.to_numpy()]
        size = self.ends[index + 1] - self.ends[index]
        total = np.append(0, np.cumsum(size))
        last = np.cumsum(pc.list_value_length(split).to_numpy())
        counts = np.diff(total[last], prepend=0) + 1
        out = np.full(counts.sum(), end_id, np.uint32)
        inside = np.ones(len(out), bool)
        inside[np.cumsum(counts) - 1] = False
        out[inside] = self.ids[np.repeat(self.ends[index] - total[:-1], size) + np.arange(total[-1])]
        return out, counts


_encoders: dict[str, WordEncoder] = {}


def encoder(file: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file; it lives as long as the Python process."""
    if file not in _encoders:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders[file] = WordEncoder(file)
    return _encoders[file]


def _arrow(columns: dict[str, tuple[list, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns.values()], list(columns))


def tokenize(docs: DataFrame, file: str, end_id: int, key: str = "doc_id", text: str = "text",
             order: Column | None = None) -> DataFrame:
    """(key, place, ids) per row: little-endian 16- or 32-bit ids, as the vocabulary needs.

    ``place`` holds the value of ``order``, by default the key.
    """
    kind = _id_type(file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            ids, counts = encoder(file).encode(block.column("text").cast(pa.string()), end_id)
            ends = np.cumsum(counts)
            parts = [ids[e - n:e].astype(kind).tobytes() for e, n in zip(ends, counts)]
            yield pa.RecordBatch.from_arrays([block.column("key"), block.column("place"), pa.array(parts, pa.binary())],
                                             ["key", "place", "ids"])

    number = F.col(key).cast("long")
    place = (number if order is None else order).cast("double" if order is not None else "long")
    source = docs.select(number.alias("key"), place.alias("place"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(run, f"key long, place {source.schema['place'].dataType.simpleString()}, ids binary")


def _id_type(file: str) -> str:
    return "<u2" if Tokenizer.from_file(file).get_vocab_size() <= 1 << 16 else "<u4"


def count_ids(tokenized: DataFrame, kind: str) -> np.ndarray:
    """Occurrences of each id in the whole corpus."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), minlength=len(total))
            found[:len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield _arrow({"id": (seen, pa.int64()), "n": (total[seen], pa.int64())})

    rows = tokenized.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in rows), default=-1) + 1, np.int64)
    for row in rows:
        counts[row.id] = row.n
    return counts


def _compress(tokenized: DataFrame, kind: str, lengths: np.ndarray) -> DataFrame:
    """(place, key, n, offsets, bits): each document's coded ids and its checkpoints."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for block in text_blocks(batches, "ids"):
            parts = block.column("ids").to_pylist()
            counts = np.array([len(p) for p in parts]) // np.dtype(kind).itemsize
            bits, first, at = code.encode(np.frombuffer(b"".join(parts), kind), counts)
            ends = np.cumsum(counts)
            checkpoints = [(at[e - n:e:STRETCH] - 8 * f).astype("<i8").tobytes() for e, n, f in zip(ends, counts, first)]
            yield _arrow({"place": (block.column("place"), block.column("place").type),
                          "key": (block.column("key"), pa.int64()), "n": (counts, pa.int64()),
                          "offsets": (checkpoints, pa.binary()),
                          "bits": ([bits[a:b] for a, b in zip(first, first[1:])], pa.binary())})

    kind_of_place = tokenized.schema["place"].dataType.simpleString()
    return tokenized.mapInArrow(run, f"place {kind_of_place}, key long, n long, offsets binary, bits binary")


def _to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join sorted documents to blocks; ``first_token`` counts from the start of the shard."""
    shard, first = TaskContext.get().partitionId(), 0
    held: list[tuple] = []
    size = 0

    def block() -> pa.RecordBatch:
        starts = np.cumsum([0] + [len(bits) for *_, bits in held])
        offsets = [np.frombuffer(o, "<i8") + 8 * s for (_, _, o, _), s in zip(held, starts)]
        return _arrow({"shard": ([shard], pa.int32()), "first_token": ([first], pa.int64()),
                       "keys": ([[k for k, *_ in held]], pa.list_(pa.int64())),
                       "counts": ([[n for _, n, *_ in held]], pa.list_(pa.int64())),
                       "offsets": ([np.concatenate(offsets).tobytes()], pa.binary()),
                       "bits": ([b"".join(bits for *_, bits in held)], pa.binary())})

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns[1:])):
            held.append(row)
            size += len(row[3])
            if size >= BLOCK_BYTES:
                yield block()
                first += sum(n for _, n, *_ in held)
                held, size = [], 0
    if held:
        yield block()


def write_tokens(docs: DataFrame, path: str, file: str, end_id: int, key: str = "doc_id", text: str = "text",
                 order: Column | None = None) -> None:
    """Encode every text and write the folder ``path``, in ascending order of ``key`` or of the number ``order``.

    ``file`` is a vocabulary of the tokenizers library that drops white space;
    each document is closed by ``end_id``. Null texts are empty, null keys come
    first, rows that repeat a key follow each other, and an empty table gives a
    folder without blocks.
    """
    spark, kind = docs.sparkSession, _id_type(file)
    with passing_tables(spark):
        with passing_tables(spark):
            tokenized = store(tokenize(docs, file, end_id, key, text, order), "token-ids")
            lengths = code_lengths(count_ids(tokenized, kind))
            codes = [(i, int(n)) for i, n in enumerate(lengths) if n]
            spark.createDataFrame(codes, "id int, bits int").coalesce(1).write.parquet(f"{path}/codes")
            # Stored, as sorting by range reads its input twice.
            coded = store(_compress(tokenized, kind, lengths), "coded-tokens", lasting=True)
        (coded.repartitionByRange("place").sortWithinPartitions("place", "bits")
         .mapInArrow(_to_blocks, BLOCK_SCHEMA).write.parquet(f"{path}/blocks"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder: (key, start, n_tokens, ids), ids as little-endian 32-bit integers.

    ``start`` is the number of tokens before the document in the whole folder.
    """
    codes = spark.read.parquet(f"{path}/codes").collect()
    lengths = np.zeros(max((r.id for r in codes), default=0) + 1, np.uint8)
    for row in codes:
        lengths[row.id] = row.bits
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    sizes = blocks.select("shard", F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    totals = {r.shard: r.n for r in sizes.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    before = dict(zip(sorted(totals), np.cumsum([0] + [totals[s] for s in sorted(totals)]).tolist()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["counts"])
                stretches = -(-counts // STRETCH)
                size = np.full(stretches.sum(), STRETCH)
                size[np.cumsum(stretches) - 1] = counts - STRETCH * (stretches - 1)
                ids = code.decode(row["bits"], np.frombuffer(row["offsets"], "<i8"), size)
                ends = np.cumsum(counts)
                start = before[row["shard"]] + row["first_token"] + ends - counts
                yield _arrow({"key": (row["keys"], pa.int64()), "start": (start, pa.int64()),
                              "n_tokens": (counts, pa.int64()),
                              "ids": ([ids[e - n:e].astype("<u4").tobytes() for e, n in zip(ends, counts)], pa.binary())})

    return blocks.mapInArrow(run, "key long, start long, n_tokens long, ids binary")


def tokens_round_trip(docs: DataFrame, file: str, end_id: int = 2, order: Column | None = None) -> DataFrame:
    """Write the documents' tokens and report what the files hold for each document."""
    path = new_folder(docs.sparkSession, "tokens")
    write_tokens(docs, path, file, end_id, order=order)
    return read_tokens(docs.sparkSession, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, places and checksums of the documents table, as read from its token files."""
    return tokens_round_trip(read_corpus(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
