"""Hashes of all windows of a long array at once, for texts as bytes or as words."""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
#: ASCII white space: the space and U+0009 to U+000D.
WHITE = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of ``values`` times the powers of the base, and the inverse powers."""
    size = 1 << max(16, len(values).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(BASE, size)[: len(values)], out=sums[1:])
    return sums, _powers(pow(BASE, -1, 1 << 64), size)


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of ``values[i : i + length]`` for every i that has one."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    sums, inverse = _sums(values)
    return mix((sums[length:] - sums[:-length]) * inverse[: len(values) - length + 1])


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each ``values[start:end]``."""
    sums, inverse = _sums(values)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


class Words:
    """The words of some texts, as one array of hashes.

    ``first[d]`` and ``first[d + 1]`` bound the words of text d; ``doc`` is each word's text.
    """

    def __init__(self, texts: list[bytes], between: np.ndarray):
        data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        inside = np.concatenate([[False], ~between[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        borders = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.first = np.searchsorted(self.starts, borders)
        self.counts = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = span_hashes(BYTE_VALUES[data], self.starts, self.ends)
        self.left = self.first[1:][self.doc] - np.arange(len(self.doc))  # words from here to the text's end


def covered(starts: np.ndarray, length: int) -> np.ndarray:
    """Marks every place that a window of ``length`` from a marked start covers."""
    ends = np.cumsum(starts, dtype=np.int32)
    ends[length:] -= ends[:-length].copy()
    return ends > 0


def contains(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` are among ``sorted_keys``."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)] == keys
