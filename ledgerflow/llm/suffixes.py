"""Repeated windows in one block of bytes, by a hash-compared suffix sort.

Prefix polynomial hashes give the hash of any substring at once, so a binary
search finds how far two suffixes agree. The merge sort below compares suffixes
that way, all pairs of a merge level together. Neighbours that agree over a
whole window are equal; their bytes are then compared, since hashes can collide.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
#: What each byte value counts in a polynomial.
BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``count`` of them."""
    if base not in _powers or len(_powers[base]) < count:
        factors = np.full(count, base, np.uint64)
        factors[:1] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base]


class PrefixHashes:
    """Hashes of all substrings of ``data`` (polynomials modulo 2**64)."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTES[data] * powers(BASE, len(data))[: len(data)], out=self.sums[1:])
        self.shift = powers(INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, length: int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.shift[start]

    def all(self, length: int) -> np.ndarray:
        """The hash of every substring of this length, in order."""
        count = max(0, len(self.sums) - length)
        return (self.sums[length:] - self.sums[:count]) * self.shift[:count]

    def common(self, x: np.ndarray, y: np.ndarray, most: int) -> np.ndarray:
        """How many bytes, up to ``most``, agree from positions x and y on."""
        found, step = np.zeros(len(x), np.int64), 1 << (most.bit_length() - 1)
        while step:
            able = np.flatnonzero(found + step <= most)
            a = able[self.of(x[able] + found[able], step) == self.of(y[able] + found[able], step)]
            found[a] += step
            step >>= 1
        return found


def sorted_suffixes(data: np.ndarray, hashes: PrefixHashes, starts: np.ndarray, group: np.ndarray, depth: int):
    """``starts`` sorted by group, then by the ``depth`` bytes from there on.

    ``group`` is ascending. Runs of 1, 2, 4, ... suffixes of a group are merged:
    each suffix finds its place in the neighbouring run by binary search.
    """
    first = np.searchsorted(group, group)
    size = np.searchsorted(group, group, "right") - first
    place, order, run = np.arange(len(starts)) - first, starts.copy(), 1
    while run < size.max(initial=0):
        live = np.flatnonzero(size > run)
        index, base, total = place[live], first[live], size[live]
        right = (index // run) % 2
        begin = np.minimum(np.where(right == 1, index // run * run - run, index // run * run + run), total)
        low, high = begin.copy(), np.minimum(begin + run, total)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            x, y = order[live[open_]], order[base[open_] + middle]
            same = hashes.common(x, y, depth)
            whole, at = same >= depth, np.minimum(same, depth - 1)
            # A suffix of the right run goes behind equal ones of the left run.
            after = np.where(whole, right[open_] == 1, data[y + at] < data[x + at])
            low[open_] = np.where(after, middle + 1, low[open_])
            high[open_] = np.where(after, high[open_], middle)
        target = np.where(right == 1, index - run, index) + low - begin
        merged = order.copy()
        merged[base + target] = order[live]
        order, run = merged, run * 2
    return order


def repeated_windows(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """For each start, whether the ``length`` bytes from there equal those of another start of its group."""
    by_group = np.lexsort((starts, group))
    hashes = PrefixHashes(data)
    order = sorted_suffixes(data, hashes, starts[by_group], group[by_group], length)
    x, y = order[:-1], order[1:]
    beside = group[by_group][:-1] == group[by_group][1:]
    same = np.flatnonzero(beside)[hashes.common(x[beside], y[beside], length) >= length]
    pairs = np.stack([x[same], y[same]], axis=1)
    found = np.isin(starts, pairs)
    # Pairs at the same distance from each other, one byte on, are compared as one stretch.
    pairs = pairs[np.lexsort((pairs[:, 0], pairs[:, 1] - pairs[:, 0]))]
    breaks = np.flatnonzero((np.diff(pairs, axis=0) != 1).any(axis=1)) + 1
    for a, b in zip(np.append(0, breaks), np.append(breaks, len(pairs)), strict=True):
        if a < b:
            (p, q), stretch = pairs[a], b - a + length - 1
            if not np.array_equal(data[p : p + stretch], data[q : q + stretch]):
                return _compared_bytes(data, starts, group, length)
    return found


def _compared_bytes(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """The same answer without hashes, for the rare block in which they collide."""
    text, seen = data.tobytes(), {}
    keys = [(g, text[s : s + length]) for s, g in zip(starts.tolist(), group.tolist(), strict=True)]
    for key in keys:
        seen[key] = seen.get(key, 0) + 1
    return np.array([seen[key] > 1 for key in keys], bool)
