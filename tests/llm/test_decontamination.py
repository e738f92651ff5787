import random
import re

import pytest

from vendora.llm import decontamination
from vendora.llm.decontamination import contamination, drop_contaminated


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(docs, items):
    out = []
    for doc, text in docs:
        have, hit, names = words(text), set(), set()
        for item, passage in items:
            want = words(passage)
            for window in [want[i:i + 10] for i in range(max(1, len(want) - 9))] if want else []:
                for at in range(len(have) - len(window) + 1):
                    if have[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(str(item))
        out.append((doc, len(have), len(hit), tuple(sorted(names))))
    return sorted(out, key=repr)


def corpus(seed):
    rng = random.Random(seed)
    vocabulary = ["the", "of", "Ça", "x1"] + [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 3, 10, 11, 25])))) for i in range(12)]
    items += [(50, None), (51, "the, of."), (3, items[4][1]), (52, " ".join(["the"] * 12))]
    docs = []
    for i in range(60):
        text = rng.choices(vocabulary, k=rng.randrange(80))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(text) + 1)
            text[at:at] = (rng.choice(items)[1] or "").upper().split()
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text)))
    return docs + [(None, None), (100, ""), (101, "the " * 30), (5, docs[5][1])], items


@pytest.mark.parametrize("at_once", [200_000, 7])
def test_matches_brute_force(spark, documents, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", at_once)
    docs, items = corpus(at_once)
    table = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(documents(docs), table).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found), key=repr) == plain(docs, items)
    assert all(set(r["items"]) <= set(r.near_items) for r in found)


def test_proximity_match(spark, documents):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    moved = "alpha beta new gamma delta epsilon zeta theta eta iota kappa"
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = documents([(1, moved), (2, passage), (3, " ".join(reversed(passage.split())))])
    found = {r.doc_id: (r.n_hit, r.near_items) for r in contamination(docs, items).collect()}
    assert found == {1: (0, ["1"]), 2: (10, ["1"]), 3: (0, [])}
    assert {r.doc_id for r in drop_contaminated(docs, items).collect()} == {1, 3}


def test_items_without_an_id_count(spark, documents):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    items = spark.createDataFrame([(None, passage), (4, "one two three")], "item_id long, text string")
    docs = documents([(1, f"so {passage}"), (2, "alpha beta"), (3, f"{passage} one two three")])
    found = {r.doc_id: (r.n_hit, r["items"]) for r in contamination(docs, items).collect()}
    assert found == {1: (10, []), 2: (0, []), 3: (13, ["4"])}
    assert contamination(docs, items.where("item_id is null")).where("n_hit = 10").count() == 2


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(documents([]), none).count() == 0
    assert contamination(documents(["a b"]), none).first().n_hit == 0
