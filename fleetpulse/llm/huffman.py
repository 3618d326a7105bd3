"""Canonical length-limited Huffman codes over integer ids, on whole arrays."""

from __future__ import annotations

import numpy as np

BLOCK = 512


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits, by package-merge; 0 for ids that never occur."""
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        out[used] = 1
        return out
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids need codes of more than {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    row, from_leaf = weights, [np.ones(len(used), dtype=bool)]
    for _ in range(limit - 1):
        even = len(row) // 2 * 2
        both = np.concatenate([weights, row[:even:2] + row[1:even:2]])
        order = np.argsort(both, kind="stable")
        row = both[order]
        from_leaf.append(order < len(weights))
    lengths, take = np.zeros(len(used), dtype=np.uint8), 2 * len(used) - 2
    for leaf in reversed(from_leaf):
        leaves = int(leaf[:take].sum())
        lengths[:leaves] += 1
        take = 2 * (take - leaves)
    out[used] = lengths
    return out


class Code:
    """The canonical code of given lengths: shorter codes first, equal ones by id."""

    def __init__(self, lengths: np.ndarray):
        used = np.flatnonzero(lengths)
        used = used[np.argsort(lengths[used], kind="stable")]
        own = lengths[used].astype(np.int64)
        self.limit = int(own.max(initial=1))
        self.lengths = lengths
        spans = np.int64(1) << (self.limit - own)
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.codes[used] = (np.cumsum(spans) - spans) >> (self.limit - own)
        # A code fills the table from itself to the next one, so a look-up of the next bits gives the id.
        self.table = np.zeros(1 << self.limit, dtype=np.uint32)
        self.table[: spans.sum()] = np.repeat(used, spans)

    def encode(self, ids: np.ndarray, first: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Bits of several sequences ids[first[k]:first[k + 1]], each from a whole byte on.

        Returns (bytes, first byte of each sequence and their number, bit
        offset of every id from the start of the bytes).
        """
        length = self.lengths[ids].astype(np.int64)
        before = np.concatenate([[0], np.cumsum(length)])
        size = -(-np.diff(before[first]) // 8)
        at = np.concatenate([[0], np.cumsum(size)])
        bit = before[:-1] + np.repeat(8 * at[:-1] - before[first[:-1]], np.diff(first))
        if not len(ids):
            return b"", at, bit
        shifted = self.codes[ids] << (64 - (bit & 31) - length).astype(np.uint64)
        word = bit >> 5
        out = np.zeros(int(word[-1]) + 2, dtype=np.uint64)
        new = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        out[word[new]] = np.bitwise_or.reduceat(shifted >> np.uint64(32), new)
        over = np.flatnonzero((bit & 31) + length > 32)  # at most one code crosses into a word
        out[word[over] + 1] |= shifted[over] & np.uint64(0xFFFFFFFF)
        return out.astype(">u4").tobytes()[: at[-1]], at, bit

    def decode(self, data: bytes, bits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of independent blocks: ``counts[k]`` ids from bit ``bits[k]`` on.

        All blocks advance together, one id a step.
        """
        padded = np.frombuffer(data + bytes(8), dtype=np.uint8).astype(np.uint32)
        words = (padded[:-3] << 24) | (padded[1:-2] << 16) | (padded[2:-1] << 8) | padded[3:]
        order = np.argsort(-counts, kind="stable")
        position, first = bits[order].copy(), (np.cumsum(counts) - counts)[order]
        active = len(order) - np.searchsorted(np.sort(counts), np.arange(int(counts.max(initial=0))), side="right")
        out = np.empty(int(counts.sum()), dtype=np.uint32)
        mask = np.uint32((1 << self.limit) - 1)
        for step, n in enumerate(active):
            now = position[:n]
            found = self.table[(words[now >> 3] >> (32 - self.limit - (now & 7)).astype(np.uint32)) & mask]
            out[first[:n] + step] = found
            position[:n] += self.lengths[found]
        return out
