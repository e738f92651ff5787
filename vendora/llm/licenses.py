"""Licence notices in documents, with how much of each notice is there and where.

Templates are fingerprinted by winnowing: of the hashes of overlapping groups
of three words, the smallest in each short window is kept. An inverted index
over these fingerprints is probed with the word groups of every document and
picks places that share enough of a template. There the template is aligned
with the text in a narrow band around the diagonal that the fingerprints give,
which allows for missing, added and changed words, except for those that tell
a licence from its relatives, such as its version.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.llm.hashing import located_terms, mix, term_hashes
from vendora.llm.license_texts import DECIDING, TEMPLATES
from vendora.llm.shared import read_corpus, text_blocks

GROUP = 3
WINNOW = 2
#: Share of a template's fingerprints that a place needs to be aligned.
MIN_SHARED = 0.1
#: Words by which text and template may drift apart, and one more for each hundred words of the template.
BAND = 8
#: Least share of a template's words that makes a finding.
MIN_COVERAGE = 0.8
SCHEMA = "key long, license string, coverage double, start long, end long"


def word_groups(terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first word) of every group of consecutive words; groups do not cross texts."""
    size = max(len(terms) - GROUP + 1, 0)
    groups = terms[:size]
    for i in range(1, GROUP):
        groups = mix(groups) + terms[i:size + i]
    room = np.repeat(np.cumsum(counts), counts)[:size] - np.arange(size)
    place = np.flatnonzero(room >= GROUP)
    return groups[place], place


def winnow(groups: np.ndarray) -> np.ndarray:
    """Positions of the groups that are smallest in one of the windows of `WINNOW` groups."""
    windows = max(len(groups) - WINNOW + 1, 1)
    return np.unique([at + np.argmin(groups[at:at + WINNOW]) for at in range(windows)])


def holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether ``phrase`` stands in ``words`` without a gap."""
    starts = np.flatnonzero(words[:max(len(words) - len(phrase) + 1, 0)] == phrase[0])
    return any(np.array_equal(words[at:at + len(phrase)], phrase) for at in starts)


class TemplateIndex:
    """Inverted index from fingerprints to places in the templates.

    Word groups that a template repeats are left out, as they point to many places.
    """

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        terms, counts, _, _ = located_terms([text.encode() for _, text in templates])
        self.words = np.split(terms, np.cumsum(counts)[:-1])
        phrases = {name: [term_hashes([p.encode()])[0] for p in DECIDING.get(name, [])] for name in set(self.names)}
        self.deciding = [[p for p in phrases[name] if holds(words, p)] for name, words in zip(self.names, self.words)]
        prints, offsets = [], []
        for words in self.words:
            groups, place = word_groups(words, np.array([len(words)]))
            chosen = winnow(groups)
            values, times = np.unique(groups, return_counts=True)
            once = times[np.searchsorted(values, groups[chosen])] == 1
            chosen = chosen[once] if once.any() else chosen
            prints.append(groups[chosen])
            offsets.append(place[chosen])
        self.sizes = np.array([len(p) for p in prints])
        order = np.argsort(np.concatenate(prints), kind="stable")
        self.prints, self.offset = np.concatenate(prints)[order], np.concatenate(offsets)[order]
        self.template = np.repeat(np.arange(len(prints)), self.sizes)[order]

    def decided(self, template: int, words: np.ndarray) -> bool:
        """Whether ``words`` hold all that tells the template's licence from its relatives."""
        return all(holds(words, phrase) for phrase in self.deciding[template])

    def candidates(self, prints: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(template, shared word, word where the template would begin) for each shared fingerprint."""
        low, high = np.searchsorted(self.prints, prints), np.searchsorted(self.prints, prints, "right")
        n = high - low
        entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        place = np.repeat(place, n)
        return self.template[entry], place, place - self.offset[entry]


def align(template: np.ndarray, text: np.ndarray, diagonal: int) -> tuple[int, int, int]:
    """(matched words, first, end) of the best banded alignment of the whole template.

    Text word i may stand for template word j if i - j lies in a band around
    ``diagonal``, see `BAND`. A match earns 2, each word left out on either side costs 1
    between matches; the text around the alignment is free.
    """
    if diagonal >= 0 and np.array_equal(text[diagonal:diagonal + len(template)], template):
        return len(template), diagonal, diagonal + len(template)
    band = BAND + len(template) // 100
    low, width = diagonal - band // 4, band + 1
    # One cell per shift: score, matches, first and end of the matched text.
    cells = [(0, 0, -1, -1)] * width
    best = (0, 0, -1, -1)
    for j, word in enumerate(template):
        row: list[tuple[int, int, int, int]] = []
        for shift in range(width):
            i = low + shift + j
            score, matched, first, end = cells[shift]
            options = [(score - 1, matched, first, end)]
            if 0 <= i < len(text) and text[i] == word:
                options.append((score + 2, matched + 1, i if first < 0 else first, i + 1))
            if shift + 1 < width:
                options.append((cells[shift + 1][0] - 1, *cells[shift + 1][1:]))
            if row:
                options.append((row[-1][0] - 1, *row[-1][1:]) if row[-1][1] else row[-1])
            row.append(max(options, key=lambda o: (o[0], -o[3])))
        cells = row
        best = max([best, *cells], key=lambda o: (o[0], -o[3]))
    return best[1:]


def _findings(index: TemplateIndex, terms: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
    """(text, template, first word, end word, coverage), the best template where several overlap."""
    template, shared, begin = index.candidates(*word_groups(terms, counts))
    ends = np.cumsum(counts)
    text = np.searchsorted(ends, shared, "right")
    order = np.lexsort((begin, template, text))
    text, template, begin = text[order], template[order], begin[order]
    # Fingerprints on nearby diagonals belong to one place.
    new = np.any([np.diff(text, prepend=-1) != 0, np.diff(template, prepend=-1) != 0,
                  np.diff(begin, prepend=-BAND) > BAND // 4], axis=0)
    place = np.flatnonzero(new)
    enough = np.diff(np.append(place, len(text))) >= MIN_SHARED * index.sizes[template[place]]
    found: dict[int, list[tuple[float, int, int, int, int]]] = {}
    for t, k, at in zip(*(x[place[enough]].tolist() for x in (text, template, begin))):
        start, size = int(ends[t] - counts[t]), len(index.words[k])
        words, slack = terms[start:ends[t]], BAND + size // 100
        if not index.decided(k, words[max(at - start - slack, 0):max(at - start + size + slack, 0)]):
            continue
        matched, first, end = align(index.words[k], words, at - start)
        coverage = matched / size
        if coverage >= MIN_COVERAGE and index.decided(k, words[first:end]):
            found.setdefault(t, []).append((coverage, matched, first, end, k))
    for t, spans in found.items():
        taken: list[tuple[int, int]] = []
        for coverage, _, first, end, k in sorted(spans, key=lambda s: (-s[1], -s[0], s[2])):
            if all(end <= a or first >= b for a, b in taken):
                taken.append((first, end))
                yield t, k, first, end, coverage


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every licence notice: (key, license, coverage, start, end).

    ``coverage`` is the share of the notice's words found in order; ``start``
    and ``end`` are code points. Where notices overlap the one with most
    matched words is reported. Texts without a notice, and nulls, have no row;
    repeated rows are reported each; an empty table gives an empty result.
    """
    index = TemplateIndex(templates)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            texts = [t or b"" for t in block.column("text").cast(pa.binary()).to_pylist()]
            terms, counts, first_byte, end_byte = located_terms(texts)
            keys, before, rows = block.column("key").to_pylist(), np.cumsum(counts) - counts, []
            for t, k, first, end, coverage in _findings(index, terms, counts) if len(terms) else ():
                a, b = first_byte[before[t] + first], end_byte[before[t] + end - 1]
                start = len(texts[t][:a].decode())
                rows.append((keys[t], index.names[k], coverage, start, start + len(texts[t][a:b].decode())))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["key", "license", "coverage", "start", "end"])

    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(run, SCHEMA).withColumnRenamed("key", key)


def scan_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the documents table."""
    return scan_licenses(read_corpus(spark, data_dir, "documents"))
