import os
import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from vendora.llm.huffman import Code, code_lengths
from vendora.llm.tokens import LETTERS, WordEncoder, tokens_round_trip

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_code_lengths():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 50, 3000):
        counts = rng.integers(0, 5, n) * rng.integers(1, 10 ** 6, n)
        lengths = code_lengths(counts)
        used = lengths[counts > 0].astype(float)
        assert (lengths[counts == 0] == 0).all() and lengths.max(initial=0) <= 20
        assert (2.0 ** -used).sum() <= 1
    fibonacci = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55])
    assert (fibonacci * code_lengths(fibonacci)).sum() == 143 + 88 + 54 + 33 + 20 + 12 + 7 + 4 + 2
    assert code_lengths(fibonacci, 4).max() == 4


@pytest.mark.parametrize("symbols", [1, 2, 40000])
def test_codes_round_trip(symbols):
    rng = np.random.default_rng(2)
    ids = np.minimum(rng.zipf(1.3, 20000) - 1, symbols - 1)
    code = Code(code_lengths(np.bincount(ids)))
    counts = np.array([1, 0, 7, 12000, 7992])
    bits, first, at = code.encode(ids, counts)
    starts = (np.cumsum(counts) - counts)[counts > 0]
    assert (code.decode(bits, at[starts], counts[counts > 0]) == ids).all()
    assert len(bits) == first[-1]


def plain(rows):
    tokenizer, start, out = Tokenizer.from_file(FILE), 0, []
    for doc, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        out.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_files_hold_the_tokenizer_output(documents):
    rng = random.Random(6)
    parts = ["The", "don't", "WON'T've", "naïve", "été", "́x", "<|endoftext|>", "a b", "x y", "12,5%", "😀👩‍👩‍👧", "İ",
             "ΣΑΣ", "...", "中文字", "\u0085", "z" * 300, "\x1c", "\x00"]
    rows = [(i * 7 % 101, rng.choice([" ", "\n", "\t\x0b "]).join(rng.choices(parts, k=rng.randrange(60)))) for i in range(101)]
    rows += [(None, "no key"), (200, None), (201, ""), (202, "long text " * 30000)]
    found = tokens_round_trip(documents(rows).repartition(5), FILE).collect()
    assert sorted((tuple(r) for r in found), key=lambda r: r[1]) == plain(rows)


def test_capital_control_marks_are_plain_text(documents):
    rows = [(1, "end <|ENDOFTEXT|> A<|EndOfText|>b <|endoftext|> The END"), (2, "next")]
    assert sorted((tuple(r) for r in tokens_round_trip(documents(rows), FILE).collect()), key=lambda r: r[1]) == plain(rows)


def test_plain_words_skip_the_full_tokenizer():
    rng = random.Random(3)
    words = ["".join(rng.choices(LETTERS, k=rng.randrange(1, 15))) + "".join(rng.choices(string.punctuation, k=rng.choice([0, 0, 1, 3])))
             for _ in range(3000)]
    words += [LETTERS + string.punctuation, *LETTERS, *("a" + mark for mark in string.punctuation)]
    encoder = WordEncoder(FILE)
    full, encoder.tokenizer = encoder.tokenizer, None
    ids, counts = encoder.encode(pa.array(words), 2)
    expected = [full.encode(word, add_special_tokens=False).ids + [2] for word in words]
    assert counts.tolist() == [len(e) for e in expected] and ids.tolist() == sum(expected, [])


def test_empty_table(documents):
    assert tokens_round_trip(documents([]), FILE).count() == 0
