"""Suffix sorting with hash comparisons, for many short strings at once."""

from __future__ import annotations

import numpy as np

from postpulse.llm.shingles import BASE, BYTE_VALUE, INVERSE, powers


class PrefixHashes:
    """Prefix polynomial hashes of a byte string: the hash of any part of it in constant time."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, len(data).bit_length())
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUE[data] * powers(BASE, size)[: len(data)], out=self.total[1:])
        self.undo = powers(INVERSE, size)

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.total[start + length] - self.total[start]) * self.undo[start]


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings ``data[s : s + length]`` and number them by content.

    Returns the order of ``starts`` and, in that order, a number per string that is equal
    for equal strings only. A merge sort whose comparisons find the common extension of
    two strings by binary search over their hashes; runs are merged all at once, each
    string looking up its place in the neighbouring run. Neighbours that the hashes call
    equal are compared byte by byte.
    """
    n = len(starts)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = PrefixHashes(data)
    steps = [1 << k for k in reversed(range(length.bit_length()))]

    def less(a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        common = np.zeros(len(a), np.int64)
        for step in steps:
            fits = np.minimum(step, length - common)
            common += np.where(hashes.of(a + common, fits) == hashes.of(b + common, fits), fits, 0)
        at = np.minimum(common, length - 1)
        x, y = data[a + at], data[b + at]
        return np.where(common >= length, or_equal, x < y)

    # The first eight bytes settle most of the order; merging goes on only where they are equal.
    head = np.zeros(n, np.uint64)
    for k in range(min(8, length)):
        head = (head << np.uint64(8)) | data[starts + k]
    order = np.argsort(head, kind="stable")
    ties = head[order]
    first = np.flatnonzero(np.concatenate([[True], ties[1:] != ties[:-1]]))
    sizes = np.diff(first, append=n)
    begin, end = np.repeat(first, sizes), np.repeat(first + sizes, sizes)
    place = np.arange(n)
    width = 1
    while width < sizes.max():
        active = np.flatnonzero(end - begin > width)
        run = begin[active] + (place[active] - begin[active]) // width * width
        odd = (run - begin[active]) // width % 2 == 1
        other = np.where(odd, run - width, np.minimum(run + width, end[active]))
        low, high = other.copy(), np.minimum(other + width, end[active])
        high = np.where(odd, run, high)
        own = starts[order[active]]
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            # strings of the left run stand before equal ones of the right run
            before = less(starts[order[middle]], own[open_], odd[open_])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        merged = order.copy()
        merged[np.where(odd, run - width, run) + (active - run) + (low - other)] = order[active]
        order = merged
        width *= 2
    a, b = starts[order[1:]], starts[order[:-1]]
    same = hashes.of(a, length) == hashes.of(b, length)
    check = np.flatnonzero(same)
    for k in range(length):
        same[check] &= data[a[check] + k] == data[b[check] + k]
    return order, np.concatenate([[0], np.cumsum(~same)])

