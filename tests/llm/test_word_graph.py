"""Repeated word sequences against a plain version that keeps every window seen so far."""

import hashlib
import random
import re

import pytest

from vendora.llm import word_graph
from vendora.llm.word_graph import WINDOW, remove_repeated_words


def plain(rows):
    """Expected (key, n_words, n_removed, kept_sha256) for rows with unique keys."""
    seen, out = set(), []
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        cut = set()
        for at in range(len(words) - WINDOW + 1):
            window = tuple(words[at:at + WINDOW])
            if window in seen:
                cut.update(range(at, at + WINDOW))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in cut)
        out.append((key, len(words), len(cut), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def corpus(seed=3):
    draw = random.Random(seed)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(50)]
    words = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    passages = [words(n) for n in (19, 20, 21, 45, 300)]
    texts = []
    for _ in range(60):
        text = words(draw.randrange(80))
        for passage in draw.sample(passages, draw.randrange(4)):
            low = draw.randrange(len(passage))
            text += draw.choice([passage, passage[low:], passage[:low], passage[5:] + passage[:25]]) + words(draw.randrange(9))
        texts.append(draw.choice([" ", "\n", " \t\x0b"]).join(text))
    return texts + [texts[7]] * 5 + [None, "", " \n ", "a " * 300, "a " * 25, "one word only " * 21]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is not None, r[0]))


def test_plain_version(spark, documents):
    rows = list(enumerate(corpus()))
    random.Random(1).shuffle(rows)
    rows.append((None, "a " * 40 + "b"))
    for parts in (1, 7):
        assert rows_of(remove_repeated_words(documents(rows).repartition(parts))) == plain(rows)


def test_small_steps(documents, monkeypatch):
    """Long texts are worked on in steps; the steps leave no trace."""
    monkeypatch.setattr(word_graph, "WORDS_AT_ONCE", 64)
    monkeypatch.setattr(word_graph, "BYTES_AT_ONCE", 100)
    monkeypatch.setattr(word_graph, "LONG_WORD", 4)
    import numpy as np
    import pyarrow as pa
    texts = [t.encode() for t in corpus() if t]
    keys = np.arange(len(texts))
    block = pa.RecordBatch.from_pydict({"key": keys, "tag": keys * 0, "text": pa.array(texts, pa.binary())})
    edges = [row for out in word_graph.find_edges([block]) for row in out.to_pylist()]
    covered = {(r["key"], r["at"] + i) for r in edges for i in range(r["n"] or len(r["edges"]) // word_graph.EDGE_BYTES)}
    windows = {(k, at) for k, t in enumerate(texts) for at in range(len(t.split()) - WINDOW + 1)}
    assert covered == windows


def test_colliding_hashes(spark, documents, monkeypatch):
    """Edges that are told apart badly are found out when whole paths are compared."""
    weak = word_graph.later_edges

    def careless(batches):
        import pyarrow as pa
        for batch in weak(batches):
            yield batch
            # Claims that the first window of text 0 also starts text 1.
            yield pa.RecordBatch.from_pylist([dict(key=1, tag=0, at=0, n=1, source_key=0, source_tag=0, source_at=0)],
                                             batch.schema)
    monkeypatch.setattr(word_graph, "later_edges", careless)
    rows = [(0, " ".join(f"a{i}" for i in range(30))), (1, " ".join(f"b{i}" for i in range(30))), (2, "a b " * 20)]
    assert rows_of(remove_repeated_words(documents(rows))) == plain(rows)


def test_repeated_keys(spark, documents):
    """Equal rows are one text; other texts with that key keep what is theirs."""
    text, other = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")
    rows = [(None, text)] * 3 + [(None, other), (5, other), (5, "short")]
    got = rows_of(remove_repeated_words(documents(rows).repartition(4)))
    assert sorted((str(r[0]), r[1], r[2]) for r in got) == [("5", 1, 0), ("5", 30, 30)] + [("None", 30, 0)] * 4


def test_empty_table(spark, documents):
    assert remove_repeated_words(documents([])).collect() == []
