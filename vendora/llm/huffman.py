"""Canonical length-limited Huffman codes over token ids, with numpy."""

from __future__ import annotations

import numpy as np

#: Tokens between two bit-offset checkpoints; all stretches of a block are decoded side by side.
STRETCH = 256
MIN_LIMIT = 20


def code_lengths(counts: np.ndarray, limit: int | None = None) -> np.ndarray:
    """Bits for each id, 0 for ids that never occur, by package merging.

    ``limit`` is the longest code; by default 20 bits, or what the number of
    ids needs.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if limit is None:
        limit = max(MIN_LIMIT, int(len(used) - 1).bit_length())
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids need codes of more than {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    coins = counts[order].astype(np.float64)
    merged, single = np.zeros(0), []
    for _ in range(limit):
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([coins, packages])
        rank = np.argsort(both, kind="stable")
        merged = both[rank]
        single.append(rank < len(coins))
    take = 2 * (len(coins) - 1)
    for level in reversed(single):
        coins_taken = int(level[:take].sum())
        lengths[order[:coins_taken]] += 1
        take = 2 * (take - coins_taken)
    return lengths


class Code:
    """Encoder and decoder tables made from the code lengths alone."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        self.limit = int(lengths.max(initial=1))
        width = np.left_shift(1, self.limit - self.lengths[order])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (np.cumsum(width) - width) >> (self.limit - self.lengths[order])
        self.symbol = np.zeros(1 << self.limit, np.uint32)
        self.symbol[:width.sum()] = np.repeat(order, width)

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Bits of consecutive sequences of ``counts`` ids, each from a new byte on.

        Returns the bytes, the first byte of each sequence (and the end), and
        the bit offset of every token.
        """
        bits = self.lengths[ids]
        ends = np.append(0, np.cumsum(bits))
        last = np.cumsum(counts)
        size = -(-(ends[last] - ends[last - counts]) // 8)
        first = np.append(0, np.cumsum(size))
        at = ends[:-1] + np.repeat(8 * first[:-1] - ends[last - counts], counts)
        words = np.zeros((first[-1] + 15) // 8, np.uint64)
        if len(ids):
            word, room = at >> 6, 64 - (at & 63) - bits
            code = self.codes[ids]
            new = np.flatnonzero(np.diff(word, prepend=-1))
            inside = np.where(room >= 0, code << np.maximum(room, 0).astype(np.uint64),
                              code >> np.maximum(-room, 0).astype(np.uint64))
            words[word[new]] = np.bitwise_or.reduceat(inside, new)
            split = np.flatnonzero(room < 0)
            words[word[split] + 1] |= code[split] << (64 + room[split]).astype(np.uint64)
        return words.astype(">u8").tobytes()[:first[-1]], first, at

    def decode(self, data: bytes, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of the stretches that begin at the given bits, one after the other."""
        raw = np.frombuffer(data + bytes(8), np.uint8)
        out = np.zeros(int(counts.sum()), np.uint32)
        place, at = np.cumsum(counts) - counts, at.astype(np.int64)
        left = counts.astype(np.int64)
        while len(at):
            byte = at >> 3
            peek = np.zeros(len(at), np.int64)
            for i in range(4):
                peek = (peek << 8) | raw[byte + i]
            symbol = self.symbol[(peek >> (32 - self.limit - (at & 7))) & ((1 << self.limit) - 1)]
            out[place] = symbol
            at = at + self.lengths[symbol]
            place, left = place + 1, left - 1
            if not left.all():
                more = left > 0
                at, place, left = at[more], place[more], left[more]
        return out
