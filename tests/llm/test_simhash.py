import random
import re

import pytest
import xxhash

from vendora.llm.components import connected_components
from vendora.llm.simhash import drop_near_duplicates, near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = {i: plain_fingerprint(t) for i, t in rows}
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and component[b] < component[a]:
                    component[a], changed = component[b], True
    return {(i, f"{prints[i]:016x}", component[i]) for i in prints}


def near_copies(seed, texts=12, copies=8, words=400):
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(500)]
    out = []
    for _ in range(texts):
        base = rng.choices(vocabulary, k=words)
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(words)] = rng.choice(vocabulary)
            out.append(" ".join(copy))
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("texts", [
    near_copies(1),
    ["", None, "  \n", "One", "one", "one two", "a b c", "A  B\tC", "a b c", "a b c d", "É x y", "é x y"],
])
def test_matches_brute_force(documents, texts):
    rows = list(enumerate(texts))
    assert {tuple(r) for r in near_duplicates(documents(rows)).collect()} == plain_groups(rows)


def test_long_text_in_several_steps(monkeypatch):
    from vendora.llm import simhash
    text = " ".join(f"w{i * i % 977}" for i in range(5000))
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)
    pieces = simhash._words(text.encode(), 10)
    assert [w for p in pieces for w in p] == text.encode().split()


def test_long_index_lists_are_compared_in_blocks(documents, monkeypatch):
    from vendora.llm import simhash
    monkeypatch.setattr(simhash, "LIST_BLOCK", 3)
    rows = list(enumerate(near_copies(2, texts=3, copies=20)))
    assert {tuple(r) for r in near_duplicates(documents(rows)).collect()} == plain_groups(rows)


def test_one_document_of_each_group_stays(documents):
    docs = documents([(3, "a b c d"), (1, "A b c d"), (7, "x y z"), (None, "a b c d")])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 7]


def test_repeated_rows_and_rows_without_an_id_count_as_copies(documents):
    docs = documents([(5, "a b c d"), (2, "a b c d"), (2, "a b c d"), (2, "A b c d"), (None, "x y z"), (None, "x y z"),
                      (2, "other words here")])
    kept = sorted((r.doc_id or 0, r.text.lower()) for r in drop_near_duplicates(docs.repartition(3)).collect())
    assert kept == [(0, "x y z"), (2, "a b c d"), (2, "other words here")]


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0


def test_components_of_a_chain(spark):
    rng = random.Random(5)
    links = [(i, i + 1) if rng.random() < 0.5 else (i + 1, i) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "x long, y long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}
