"""Maximal repeats in a set of byte strings, by an enhanced suffix array.

An enhanced suffix array is the sorted list of suffixes with the lengths of the
prefixes that neighbours share. Scanning those lengths with a stack gives the
common-prefix intervals: nested groups of suffixes, each with all the places
where one string occurs. A group whose places are preceded by different bytes
can't be extended to the left, so it is a maximal repeat.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from podium.llm.batches import SLICE_BYTES, SpanHasher


class Repeats(NamedTuple):
    """Groups of equal strings: group g is places[first[g]:last[g] + 1], each length[g] bytes long."""

    places: np.ndarray
    length: np.ndarray
    first: np.ndarray
    last: np.ndarray


def prefix_intervals(shared: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All common-prefix intervals of at least the given length: length, first and last suffix.

    shared[i] is the length of the prefix that suffixes i - 1 and i share.
    """
    found, stack = [], []  # open intervals, longer ones on top: (length, first suffix)
    for i, length in enumerate(np.append(shared, 0).tolist()):
        first = i - 1
        while stack and stack[-1][0] > length:
            height, first = stack.pop()
            found.append((height, first, i - 1))
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, first))
    lengths, first, last = np.array(found, np.int64).reshape(-1, 3).T
    return lengths, first, last


def maximal_repeats(data: np.ndarray, offsets: np.ndarray, least: int) -> Repeats:
    """Every maximal repeat of at least the given length, with all its places in data.

    String i is data[offsets[i]:offsets[i + 1]]; repeats don't cross strings.
    A repeat that begins at the start of a string counts as maximal there.
    """
    empty = np.zeros(0, np.int64)
    count = np.maximum(np.diff(offsets) - least + 1, 0)
    string = np.repeat(np.arange(len(count), dtype=np.int32), count)
    start = np.arange(len(string)) + np.repeat(offsets[:-1] - np.cumsum(count) + count, count)
    if not len(start):
        return Repeats(empty, empty, empty, empty)
    # only suffixes whose first bytes occur again can be in a group
    key = np.empty(len(start), np.uint64)
    for block in range(0, len(data), SLICE_BYTES):
        own = slice(*np.searchsorted(start, [block, block + SLICE_BYTES]))
        key[own] = SpanHasher(data[block:block + SLICE_BYTES + least]).grams(least)[start[own] - block]
    order = np.argsort(key, kind="stable")
    key = key[order]
    again = np.diff(key) == 0
    again = np.append(again, False) | np.append(False, again)
    key, order = key[again], order[again]
    start, string = start[order], string[order]
    if not len(start):
        return Repeats(empty, empty, empty, empty)
    first_of_run = np.diff(key, prepend=~key[:1]) != 0
    run = np.cumsum(first_of_run) - 1
    before = np.where(start == offsets[string], -1, data[start - 1].astype(np.int16))
    changes = (before == -1) | ~first_of_run & (before != np.roll(before, 1))
    wanted = (np.bincount(run, changes) > 0)[run]
    start, before, run, end = start[wanted], before[wanted], run[wanted], offsets[string[wanted] + 1]
    if not len(start):
        return Repeats(empty, empty, empty, empty)

    width = int((end - start).max())
    if width <= 4 * least:
        start, before, shared = _sorted_short(data, start, end, before, run, width)
    else:
        start, before, shared = _sorted_long(data, start, end, before)
    length, first, last = prefix_intervals(shared, least)
    border, change = np.cumsum(before == -1), np.cumsum(np.diff(before, prepend=before[0]) != 0)
    left_diverse = (border[last] - border[first] + (before[first] == -1) > 0) | (change[last] > change[first])
    return Repeats(start, length[left_diverse], first[left_diverse], last[left_diverse])


def _sorted_short(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray, run: np.ndarray,
                  width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort suffixes of bounded length as rows of bytes, eight bytes at a time."""
    room = -(-width // 8) * 8
    padded = np.concatenate([data, np.zeros(room, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, room)[start]
    left = end - start
    rows[np.arange(room) >= left[:, None]] = 0
    order = np.lexsort((*rows.view(">u8").T[::-1], run))
    rows, left = rows[order], left[order]
    differs = rows[1:] != rows[:-1]
    same = np.where(differs.any(axis=1), differs.argmax(axis=1), room)
    return start[order], before[order], np.append(0, np.minimum(same, np.minimum(left[1:], left[:-1])))


def _sorted_long(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                 before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort suffixes of any length as byte strings."""
    raw, shared = data.tobytes(), [0]
    order = np.array(sorted(range(len(start)), key=lambda i: raw[start[i]:end[i]]))
    start, end = start[order], end[order]
    for a, b, most in zip(start[:-1].tolist(), start[1:].tolist(), np.minimum(end[:-1] - start[:-1], end[1:] - start[1:])):
        differs = data[a:a + most] != data[b:b + most]
        shared.append(int(differs.argmax()) if differs.any() else int(most))
    return start, before[order], np.array(shared)
