"""Spelling variants against a plain comparison of all words."""

import random
import re
from collections import Counter

from vendora.llm import spelling
from vendora.llm.spelling import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    out = []
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None))
    return sorted(out)


def corpus(seed=5):
    """Made-up words with one to three edits, with counts that tie or double."""
    draw = random.Random(seed)
    letters = "abcdezàéÀÿ×"
    words = {"".join(draw.choice(letters) for _ in range(draw.randrange(4, 9))) for _ in range(60)}
    for word in [*words, *words]:
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(word))
            word = draw.choice([word[:at] + word[at + 1:], word[:at] + draw.choice(letters) + word[at:],
                                word[:at] + draw.choice(letters) + word[at + 1:]]) or "a"
            words.add(word)
    bag = [w.upper() if draw.random() < 0.1 and w.isascii() else w for w in sorted(words)
           for _ in range(draw.choice([1, 2, 3, 3, 6, 12, 12, 24, 50]))]
    draw.shuffle(bag)
    return [draw.choice([" ", "1", ", "]).join(bag[i::40]) for i in range(40)] + [None, "", " ", "x" * 3000, "x" * 2999]


def test_plain_version(spark, documents, monkeypatch):
    texts = corpus()
    texts += [texts[-1]] * 2 + [texts[-2]] * 6
    assert sorted(map(tuple, spelling_variants(documents(texts)).collect())) == plain(texts)
    # The same with blocks of a few words each.
    monkeypatch.setattr(spelling, "LETTERS_IN_BLOCK", 20)
    assert sorted(map(tuple, spelling_variants(documents(texts)).collect())) == plain(texts)


def test_steps_end_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "CHARS_AT_ONCE", 7)
    text = "one twotwotwo, three 4 éééééééé Five"
    assert [w for part in spelling._words(text) for w in part] == ["one", "twotwotwo", "three", "é" * 8, "five"]


def test_empty_table(spark, documents):
    assert spelling_variants(documents([])).collect() == []
