"""Group the spelling variants of a corpus' vocabulary.

Two words are near if they differ by one letter: inserted, deleted or replaced.
Each word has a vector of letter counts. A replaced letter puts two words at a
squared distance of two, an inserted one at a distance of one, so distances
single out the few pairs whose letters need to be compared in order. The
distances of two blocks of words come from one matrix product.

Blocks hold words of one length whose letters are spread alike over a few
groups of letters. One edit moves at most one letter from group to group, or
adds one, so a block only meets a fixed number of others, of its own length or
the next. Large blocks are split, which bounds the memory of a task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendora.llm.shared import store, text_blocks

#: a to z and the accented letters from U+00C0 on.
LETTERS = "".join(map(chr, [*range(97, 123), *range(0xC0, 0x100)]))
WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
#: A form is at least so many times as frequent as its variants.
MIN_RATIO = 2
GROUPS = 6
LETTERS_IN_BLOCK = 1 << 12
CHARS_AT_ONCE = 1 << 20
DISTINCT_AT_ONCE = 1 << 17
ROWS_AT_ONCE = 1 << 14
LETTER_INDEX = np.zeros(256, np.int64)
LETTER_INDEX[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))
NEAR_SCHEMA = "word string, n_near long, best_n long, best string"


def _words(text: str) -> Iterator[list[str]]:
    """The words of a text with A-Z lower-cased, long texts in several lists."""
    at = 0
    while at < len(text):
        end = at + CHARS_AT_ONCE
        if end < len(text) and (inside := WORD.match(text, end)):
            end = inside.end()
        yield WORD.findall(text[at:end].encode().lower().decode())
        at = end


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n), added up within the task as far as memory is bounded."""
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.string()),
                                           "n": pa.array(list(counts.values()), pa.int64())})

    counts: Counter = Counter()
    for block in text_blocks(batches, "text"):
        for text in block.column("text").to_pylist():
            for words in _words(text or ""):
                counts.update(words)
                if len(counts) > DISTINCT_AT_ONCE:
                    yield batch()
                    counts.clear()
    yield batch()


def vocabulary(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS,
               min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of all words that are long and frequent enough."""
    return (docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count_words, "word string, n long")
            .where(F.char_length("word") >= min_letters)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _cell(word: Column) -> Column:
    """Letters of each group in a word; their sum is its length."""
    digits = F.translate(word, LETTERS, "".join(str(i % GROUPS) for i in range(len(LETTERS))))
    return F.array(*[F.char_length(digits) - F.char_length(F.replace(digits, F.lit(str(g)), F.lit("")))
                     for g in range(GROUPS)])


def _neighbours(cell: Column) -> Column:
    """Cells that one edit leads to; of two cells of the same length only one lists the other."""
    def moved(*steps: tuple[int, int]) -> Column:
        change = dict(steps)
        return F.array(*[F.get(cell, F.lit(g)) + change.get(g, 0) for g in range(GROUPS)])

    return F.array(cell, *[moved((g, 1)) for g in range(GROUPS)],
                   *[moved((g, 1), (h, -1)) for g in range(GROUPS) for h in range(g)])


def word_blocks(words: DataFrame) -> DataFrame:
    """(cell, part, words): words of a cell, most frequent first, in parts of bounded size."""
    words = words.withColumn("cell", _cell(F.col("word")))
    parts = words.groupBy("cell").agg(
        F.ceil(F.sum(F.char_length("word")) / LETTERS_IN_BLOCK).alias("parts"))
    return (words.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("word"), "parts"))
            .groupBy("cell", "part")
            .agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("order"), "word"))).alias("words"))
            .select("cell", "part", F.col("words.word").alias("words"),
                    F.transform("words.order", lambda n: -n).alias("counts")))


def _spelled(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters (words, length) and letter counts (words, letters) of words of one length."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)
    slots = LETTER_INDEX[letters] + len(LETTERS) * np.arange(len(words))[:, None]
    counts = np.bincount(slots.ravel(), minlength=len(words) * len(LETTERS)).reshape(len(words), -1)
    return letters, counts.astype(np.float32 if letters.shape[1] < 1 << 11 else np.float64)


def near_pairs(one: list[str], two: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Indices of words in two blocks that are one edit apart; words of ``two`` are as long, or one letter longer."""
    a, x = _spelled(one)
    b, y = _spelled(two)
    size = a.shape[1]
    replaced = b.shape[1] == size
    distance = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)
    i, j = np.nonzero(distance == (2 if replaced else 1))
    found = []
    for at in range(0, len(i), step := max(1, (1 << 22) // size)):
        p, q = a[i[at:at + step]], b[j[at:at + step]]
        same = p == q[:, :size]
        if replaced:
            found.append(same.sum(axis=1) == size - 1)
        else:
            # Equal up to some letter, and from there on shifted by one.
            before = np.logical_and.accumulate(same, axis=1)
            found.append((before | (p == q[:, 1:])).all(axis=1))
    ok = np.concatenate(found) if found else np.zeros(0, bool)
    return i[ok], j[ok]


def _best(word: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word its number of near ones and the first of them."""
    order = np.lexsort((near, word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    return word[first], np.diff(np.append(first, len(word))), near[first]


def near_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare pairs of blocks; one row for each word that has near ones in the other block."""
    def found(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 4
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                          ["word", "n_near", "best_n", "best"])

    out: list[tuple] = []
    for batch in batches:
        for at in range(batch.num_rows):
            words, counts, words2, counts2, same = (c[at].as_py() for c in batch.columns)
            i, j = near_pairs(words, words2)
            # A block that is compared with itself shows both directions at once.
            sides = [(i, j, words, words2, counts2)] + ([] if same else [(j, i, words2, words, counts)])
            for word, near, mine, other, n in sides:
                out += [(mine[w], size, n[b], other[b]) for w, size, b in zip(*(v.tolist() for v in _best(word, near)))]
            if len(out) > ROWS_AT_ONCE:
                yield found(out)
                out = []
    yield found(out)


def nearest_forms(words: DataFrame) -> DataFrame:
    """(word, n_near, best_n, best) of every word of (word, n) with near ones; ``best`` is the most frequent."""
    blocks = store(word_blocks(words), "word-blocks")
    other = blocks.toDF("cell2", "part2", "words2", "counts2")
    pairs = (blocks.withColumn("cell2", F.explode(_neighbours(F.col("cell")))).join(other, "cell2")
             .where((F.col("cell") != F.col("cell2")) | (F.col("part") <= F.col("part2")))
             .select("words", "counts", "words2", "counts2",
                     ((F.col("cell") == F.col("cell2")) & (F.col("part") == F.col("part2"))).alias("same")))
    best = F.min(F.struct((-F.col("best_n")).alias("order"), "best"))
    return (pairs.mapInArrow(near_words, NEAR_SCHEMA).groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b"))
            .select("word", "n_near", (-F.col("b.order")).alias("best_n"), "b.best"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word that the forms of (word, form) lead to.

    Every round doubles the steps that are taken; as counts at least double
    with each form, a few rounds reach every root.
    """
    current = store(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = store(current.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"),
                      "roots")
        current = after.select("word", "root")
        if after.where("next is not null").isEmpty():
            return current


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every frequent word of at least five letters.

    Words are runs of letters, A-Z lower-cased. ``form`` is the most frequent
    near word (the smallest on a tie), if it is at least twice as frequent as
    the word, and null otherwise; ``root`` follows forms to the end and is the
    word itself if there is none. Null and empty texts have no words; repeated
    rows count each time; other columns don't matter; an empty table gives an
    empty result.
    """
    words = store(vocabulary(docs, text), "vocabulary")
    form = F.col("best_n") >= MIN_RATIO * F.col("n")
    forms = store(words.join(nearest_forms(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form, F.col("best")).alias("form"),
        F.when(form, F.col("best_n")).alias("form_n")), "forms")
    return forms.join(roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
