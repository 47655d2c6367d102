"""The suffix sort against comparing bytes, also where polynomial hashes collide."""

from __future__ import annotations

import numpy as np

from ledgerflow.llm.suffixes import repeated_windows


def by_bytes(data, starts, group, length):
    keys = [(g, data[s : s + length].tobytes()) for s, g in zip(starts, group)]
    return np.array([keys.count(key) > 1 for key in keys], bool)


def test_repeated_windows():
    pick = np.random.default_rng(1)
    for _ in range(60):
        data = pick.integers(97, 97 + pick.integers(1, 4), pick.integers(50, 300)).astype(np.uint8)
        length = int(pick.integers(1, 20))
        starts = np.flatnonzero(pick.random(len(data) - length + 1) < 0.8)
        group = pick.integers(0, 3, len(starts))
        assert (repeated_windows(data, starts, group, length) == by_bytes(data, starts, group, length)).all()


def test_colliding_hashes():
    # The Thue-Morse sequence and its complement have equal polynomials modulo 2**64.
    data = np.array([97 + n.bit_count() % 2 for n in range(1 << 12)], np.uint8)
    starts = np.arange(0, 2048, 16)
    group = np.zeros(len(starts), int)
    assert (repeated_windows(data, starts, group, 2048) == by_bytes(data, starts, group, 2048)).all()
