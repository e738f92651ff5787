import itertools
import random

import pytest
import xxhash

from vendora.llm.repeats import remove_repeats
from vendora.llm.shared import BLOCK_BYTES


def plain(rows):
    seen, out = set(), []
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((key, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def corpus(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé ", k=6))
    passages = [" ".join(word() for _ in range(rng.randrange(10, 60))) for _ in range(8)]
    rows = [(None, passages[0]), (500, None), (501, ""), (502, "x" * 99), (503, "x" * 100), (504, "x" * 400),
            (505, "ab" * 300), (506, "ab" * 60 + "c" + "ab" * 60), (507, passages[1] * 3)]
    for i in range(80):
        parts = [rng.choice(passages) if rng.random() < 0.5 else word() * rng.randrange(1, 4) for _ in range(rng.randrange(6))]
        text = "".join(parts)
        if rng.random() < 0.3 and text:
            at = rng.randrange(len(text))
            text = text[:at] + "#" + text[at:]
        rows.append((i, text[rng.randrange(3):]))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force(documents, seed):
    rows = corpus(seed)
    found = remove_repeats(documents(rows).repartition(7)).collect()
    key = lambda r: (r[0] is not None, r[0] or 0)
    assert sorted(((*r[:4], bytes(r[4])) for r in found), key=key) == plain(rows)


def test_text_longer_than_a_block(documents):
    text = random.Random(9).randbytes(BLOCK_BYTES * 5 // 8).hex()
    passage = text[BLOCK_BYTES - 500:BLOCK_BYTES + 500]
    found = remove_repeats(documents([(1, text), (2, f"<{passage}>")])).collect()
    assert sorted((r.doc_id, r.n_removed, r.n_spans) for r in found) == [(1, 0, 0), (2, 1000, 1)]


def test_long_text_after_empty_ones(documents):
    text = random.Random(4).randbytes(9 << 19).hex()
    passage = text[(17 << 19) + 7:(17 << 19) + 1007]
    found = remove_repeats(documents([(0, None), (1, ""), (2, text), (3, f"<{passage}>")]).coalesce(1)).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(0, 0), (1, 0), (2, 0), (3, 1000)]


def test_repeated_rows_and_empty_table(documents):
    text = " ".join(f"word{i}" for i in range(60))
    found = remove_repeats(documents([(1, text), (1, text), (2, text)])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(1, 0), (1, 0), (2, len(text))]
    assert remove_repeats(documents([])).count() == 0


def test_texts_of_one_key_with_equal_hash_bits(spark, documents):
    """Made-up texts: one repeats a passage, the other must stay whole although key and hash bits are the same."""
    rng = random.Random(5)
    passage = "".join(rng.choices("abcdefgh ", k=200))
    twice = f"{passage}-{passage}"
    bits = {xxhash.xxh64_intdigest(twice.encode(), 42) % (1 << 15)}
    other = next(t for n in itertools.count() for t in [f"{n} " + "".join(rng.choices("ijklmnop ", k=300))]
                 if xxhash.xxh64_intdigest(t.encode(), 42) % (1 << 15) in bits)
    for key in (1, None):
        rows = remove_repeats(documents([(key, twice), (key, other), (2, "short"), (2, passage)])).collect()
        removed = {(r.doc_id, r.n_bytes): r.n_removed for r in rows}
        assert removed == {(key, 401): 200, (key, len(other)): 0, (2, 5): 0, (2, 200): 200}
