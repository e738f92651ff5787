"""Source comparison against a plain version with Python's integers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from vendora.llm import divergence
from vendora.llm.divergence import PerfectHashes, shares, source_divergence


def plain(rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    seen, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        seen[lang].update(set(terms))
        counts[lang, source].update(terms)
        sources[lang].add(source)
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in seen[lang].items() if n >= 3]
        whole = sum((counts[lang, s] for s in names), Counter())

        def share(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // total for t in kept}

        p = {s: share(counts[lang, s]) for s in names}
        q = share(whole)
        for s in names:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in names if o != s]
            terms = [((p[s][t] - q[t]) ** 2 // q[t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, 200)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found[:limit])]
    return sorted(out)


def corpus(seed=2):
    draw = random.Random(seed)
    words = [f"w{chr(97 + i % 26)}{chr(0xE0 + i // 26)}" for i in range(500)] + ["Über", "ÜBER", "A", "𝒳", "b_c"]
    rows = []
    for i in range(150):
        low = draw.randrange(300)
        text = draw.choice([" ", "7", ", "]).join(draw.choice(words[low:]) for _ in range(draw.randrange(80)))
        rows.append((text, draw.choice(["en", "en", None]), draw.choice(["one", "two", None, "three"])))
    return rows + [rows[0]] * 4 + [(None, "fr", "one"), ("", "fr", "two"), ("rare", "de", "one"), ("", "en", "silent")]


def frame(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 AS part", "2 AS n")


def test_plain_version(spark, monkeypatch):
    rows = corpus()
    assert sorted(map(tuple, source_divergence(frame(spark, rows)).collect())) == plain(rows)
    # Several rounds of small shards, and counters that are emptied all the time.
    for name, value in (("TERMS_PER_ROUND", 100), ("TERMS_PER_SHARD", 30), ("TOKENS_AT_ONCE", 50), ("BYTES_AT_ONCE", 9)):
        monkeypatch.setattr(divergence, name, value)
    assert sorted(map(tuple, source_divergence(frame(spark, rows).repartition(3)).collect())) == plain(rows)


def test_perfect_hash():
    draw = np.random.default_rng(1)
    hashes = np.unique(draw.integers(0, 1 << 63, 3000, np.int64)).view(np.uint64)
    part = np.mod(hashes.view(np.int64), 3)
    table = PerfectHashes([("en", i, hashes[part == i]) for i in range(3)], {"de": 1, "en": 3})
    lang = np.full(len(hashes), table.lang["en"])
    row, slot = table.slots(lang, hashes)
    assert sorted(row.tolist()) == sorted(slot.tolist()) == list(range(len(hashes)))
    for other in (lang - 1, lang * 0 - 1):
        assert not len(table.slots(other, hashes)[0])
    assert not len(table.slots(lang, hashes + np.uint64(1))[0])


def test_shares_of_large_counts():
    counts = [0, 5, 10 ** 15]
    assert shares(np.array(counts), 10 ** 16).tolist() == [1 + 10 ** 9 * (c + 1) // 10 ** 16 for c in counts]


def test_empty_table(spark):
    assert source_divergence(frame(spark, [])).collect() == []
