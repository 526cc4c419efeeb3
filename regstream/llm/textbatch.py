"""Whole texts of an Arrow batch as flat numpy arrays, so that per-character work is vectorised.

A batch is cut into slices of about a megabyte of text (a longer text is a slice
of its own), which bounds the memory of the arrays without cutting any text.
A NULL text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
WHITE = np.zeros(256, bool)
WHITE[[32, *range(9, 14)]] = True

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first n powers of an odd constant modulo 2^64."""
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, 64, 2 * len(_POWERS)), _BASE, np.uint64)
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
    return _POWERS[:n]


def hash_pieces(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hash of each piece `values[start : start + length]` of bytes; pieces ascend, apart, none empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    total = int(lengths.sum())
    firsts = np.cumsum(lengths) - lengths
    within = np.arange(total) - np.repeat(firsts, lengths)
    picked = values if total == len(values) else values[within + np.repeat(starts, lengths)]
    terms = _BYTE_VALUES[picked] * powers(int(lengths.max()))[within]
    return mix(np.add.reduceat(terms, firsts) + lengths.astype(np.uint64))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches of at most `limit` bytes of text or of one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


class Texts:
    """UTF-8 bytes of a column of texts, each text followed by one line end.

    `starts` and `ends` bound the texts within `bytes`; the line end after each
    text is not part of it and keeps words, lines and windows apart.
    """

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "")
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
        raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        self.count = len(column)
        self.bytes = np.insert(raw, offsets[1:], 10)
        self.starts = offsets[:-1] + np.arange(self.count)
        self.ends = offsets[1:] + np.arange(self.count)

    def of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each ascending byte position lies in."""
        return np.repeat(np.arange(self.count), self.tally(positions))

    def tally(self, positions: np.ndarray) -> np.ndarray:
        """Ascending byte positions per text."""
        return np.diff(np.searchsorted(positions, np.append(self.starts, len(self.bytes))))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and lengths of the runs of anything but ASCII white space."""
        inside = ~WHITE[self.bytes]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        return edges[::2], edges[1::2] - edges[::2]

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and lengths of the lines, empty ones too."""
        ends = np.flatnonzero(self.bytes == 10)
        starts = np.append(0, ends[:-1] + 1)
        return starts, ends - starts


def windows(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of n consecutive words of one text, and the index of each window's first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = len(hashes) - n + 1
    total = np.zeros(size, np.uint64)
    for k, factor in enumerate(powers(n + 1)[1:]):
        total += hashes[k : k + size] * factor
    first = np.flatnonzero(owner[:size] == owner[n - 1 :])
    return mix(total[first]), first


def repeated(values: np.ndarray) -> np.ndarray:
    """Marks the values that occur more than once."""
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(twice, values), len(twice) - 1)
    return twice[at] == values
