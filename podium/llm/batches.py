"""Texts of Arrow batches as flat byte arrays, for vectorised per-row work.

Tasks receive their rows as Arrow record batches. These helpers cut a batch
into slices of a bounded number of bytes (one very long text makes a slice of
its own) and find words in all texts of a slice at once. Words are runs of
bytes other than ASCII white space (0x20, 0x09-0x0D).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


class TextSlice(NamedTuple):
    """Rows first..last of a batch; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in text order: byte span and the text (row of the slice) of each."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The UTF-8 bytes of a text column in slices of whole rows; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield TextSlice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = ~_SPACE[data]
    new_text = np.zeros(len(data) + 1, bool)
    new_text[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | new_text[1:-1]
    ends[:-1] &= ~inside[1:] | new_text[1:-1]
    start = np.flatnonzero(starts)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(offsets, start, "right") - 1)


def pick(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """flat[start:start + length] of every span, one behind the other."""
    before = np.cumsum(length) - length
    return flat[np.arange(int(length.sum())) + np.repeat(start - before, length)]


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, SLICE_BYTES) + 1, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n + 1], _powers[1][:n + 1]


def mix(value: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, in place."""
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    value ^= value >> np.uint64(32)
    return value


class SpanHasher:
    """64-bit hashes of byte spans; equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _power_table(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * powers[:-1], out=self._sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def grams(self, length: int) -> np.ndarray:
        """The hash of every run of length bytes, by its first byte."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:length + n] - self._sums[:n]) * self._inverse[:n])


class HashLookup:
    """Positions in a sorted array of distinct 64-bit hashes, faster than a binary search.

    The leading bits of a hash give the place to start from; few steps remain.
    """

    def __init__(self, keys: np.ndarray):
        bits = min(24, max(8, len(keys).bit_length() + 3))
        self._shift = np.uint64(64 - bits)
        self._begins = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << self._shift)
        self._steps = int(np.diff(self._begins, append=len(keys)).max())
        self._keys = np.append(keys, np.uint64((1 << 64) - 1))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The position of each hash, or -1."""
        at = self._begins[hashes >> self._shift]
        for _ in range(self._steps):
            at += self._keys[at] < hashes
        return np.where((self._keys[at] == hashes) & (at < len(self._keys) - 1), at, -1)
