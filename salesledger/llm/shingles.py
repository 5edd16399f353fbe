"""Hashed word shingles of many texts at once, with numpy on their UTF-8 bytes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
LOWER = np.arange(256, dtype=np.uint64) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint64) + 1
BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 2**64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(size, np.uint64)
    up, down = ones * BASE, ones * UNBASE
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each word between white space, A-Z taken as a-z, in blocks that end at white space."""
    block, found, start = 1 << 18, [], 0
    gaps = SPACES[data]
    while start < len(data):
        end = min(len(data), start + block)
        if end < len(data):
            inside = np.flatnonzero(gaps[start:end])
            later = np.flatnonzero(gaps[end:]) if not len(inside) else inside
            end = start + inside[-1] + 1 if len(inside) else end + later[0] if len(later) else len(data)
        gap = np.concatenate([[True], gaps[start:end], [True]])
        first = np.flatnonzero(gap[:-1] & ~gap[1:])
        last = np.flatnonzero(~gap[:-1] & gap[1:])
        up, down = _powers(max(block, 1 << int(end - start - 1).bit_length()))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(LOWER[data[start:end]] * up[: end - start])])
        found.append(mixed((sums[last] - sums[first]) * down[first]))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words; fewer words count as one shingle, none as none."""
    words = word_hashes(np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8))
    if not len(words):
        return words
    size = min(width, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for place in range(size):
        total = mixed(total * BASE + words[place : len(words) - size + 1 + place])
    return np.unique(total)
