"""Hashes of many substrings of a byte buffer at once, with numpy.

A prefix sum of position-weighted byte values gives the hash of any span in a
few operations: spans with equal bytes get equal 64-bit hashes wherever they
lie. Arithmetic wraps at 64 bits.
"""

from __future__ import annotations

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(MULTIPLIER, -1, 1 << 64)
_cache = {"powers": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One 64-bit value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_cache["powers"]) < n:
        for name, base in (("powers", MULTIPLIER), ("inverse", _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _cache[name] = np.multiply.accumulate(steps)
    return _cache["powers"][:n], _cache["inverse"][:n]


def prefix_sums(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Sums to be passed to `span_hashes`; ``values`` may map bytes that count as equal to one value."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers(len(data) + 1)[0][:-1], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for each pair of offsets."""
    return mix((sums[end] - sums[start]) * _powers(len(sums))[1][start])


#: Bytes that belong to words: digits, letters and everything beyond ASCII.
WORD_BYTES = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b > 127 for b in range(256)])
#: Byte values for hashing, with A-Z equal to a-z.
FOLDED = BYTE_VALUES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


def term_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts in order, and the number of words of each text."""
    terms, counts, _, _ = located_terms(texts)
    return terms, counts


def located_terms(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As `term_hashes`, with the first byte of every word and the byte after it, in its text."""
    data = np.frombuffer(b" ".join(t or b"" for t in texts) + b" ", np.uint8)
    inside = WORD_BYTES[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = edges[::2], edges[1::2]
    stops = np.cumsum([len(t or b"") + 1 for t in texts])
    counts = np.diff(np.searchsorted(start, stops), prepend=0)
    begin = np.repeat(np.append(0, stops)[:-1], counts)
    return span_hashes(prefix_sums(data, FOLDED), start, end), counts, start - begin, end - begin
