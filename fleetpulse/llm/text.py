"""Words of many texts at once, as positions in one byte buffer.

The functions work on slices of an Arrow string column inside Spark tasks.
A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; all of these are ASCII, so UTF-8 bytes can be cut at
them without decoding.

Hashes are polynomial (Rabin-Karp) hashes modulo 2**64: prefix sums over the
whole buffer give the hash of any run of bytes, or of any run of words, in
constant time. The base is odd, so dividing by its powers is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n or more powers of an odd base and of its inverse, modulo 2**64."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, SLICE_BYTES + 1)
        pair = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, dtype=np.uint64)
            steps[0] = 1
            pair.append(np.multiply.accumulate(steps))
        _powers[base] = (pair[0], pair[1])
    return _powers[base]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of each run values[start:end]."""
    up, down = powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    Yields (first row, row after the last, bytes, start of each text in them).
    A line feed is put after every text, so words of two texts never touch. A
    null text counts as empty; a text above the limit comes alone.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        cuts = offsets[row : stop + 1] - offsets[row]
        yield row, stop, np.insert(data[offsets[row] : offsets[stop]], cuts[1:], 10), cuts + np.arange(len(cuts))
        row = stop


class Words:
    """The words of a slice: byte positions, and the first word of each text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = _LOWER[data] if lower else data
        solid = ~_SPACE[data]
        before = np.concatenate([[False], solid[:-1]])
        self.starts = np.flatnonzero(solid & ~before)
        self.ends = np.flatnonzero(before & ~solid)
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return run_hashes(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends, _BYTE_BASE)

    def windows(self, length: int, whole: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of every run of ``length`` words inside one text.

        With ``whole``, a text of fewer words gives one run of all its words.
        Returns (hash, first run of each text, position of each run's first
        word in its text).
        """
        per_text = np.maximum(self.counts - (length - 1), 0)
        if whole:
            per_text = np.maximum(per_text, self.counts > 0)
        first = np.concatenate([[0], np.cumsum(per_text)])
        position = np.arange(first[-1]) - np.repeat(first[:-1], per_text)
        starts = np.repeat(self.first[:-1], per_text) + position
        ends = np.minimum(starts + length, np.repeat(self.first[1:], per_text))
        return run_hashes(self.hashes(), starts, ends, _WORD_BASE), first, position

    def join(self, keep: np.ndarray) -> pa.Array:
        """Each text's kept words, joined by one space."""
        starts, stops = self.starts[keep], self.ends[keep] + 1  # with the byte that follows, made a space
        kept = np.concatenate([[0], np.cumsum(keep)])[self.first]
        last = kept[1:][np.diff(kept) > 0] - 1
        stops[last] -= 1  # no space after a text's last word
        edge = np.zeros(len(self.data) + 1, dtype=np.int8)
        edge[starts] += 1
        edge[stops] -= 1
        taken = np.cumsum(edge[:-1], dtype=np.int8).view(bool)
        text = self.data.copy()
        text[self.ends] = 32
        offsets = np.concatenate([[0], np.cumsum(stops - starts)])[kept]
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text[taken])]
        return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def pack(values: np.ndarray) -> bytes:
    """An array's bytes by significance: Spark's shuffle compresses the equal high bytes away."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The array that ``pack`` was given."""
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(data, dtype=np.uint8).reshape(size, len(data) // size)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)
