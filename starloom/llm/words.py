"""Words of many texts at once, as 64-bit hashes in numpy.

A word is a run of bytes other than the six ASCII spaces (0x20, 0x09-0x0D).
"""

from __future__ import annotations

import numpy as np

SPACES = b" \t\n\r\x0b\f"
IS_SPACE = np.isin(np.arange(256), list(SPACES))
BASE = np.uint64(0x9E3779B97F4A7C15)
# One random odd value per byte; zero for spaces, so that they add nothing to a word.
BYTE_VALUES = np.where(IS_SPACE, 0, np.random.default_rng(7).integers(1, 2**63, 256, np.int64) * 2 + 1).astype(np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def word_hashes(body: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in ``body``, and the number of the text that holds it."""
    word = ~IS_SPACE[body]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(body))]
    begins[inner] = word[inner]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = starts[0]
    spans = np.diff(np.append(starts, len(body)))
    place = np.arange(len(body) - first, dtype=np.int32) - np.repeat((starts - first).astype(np.int32), spans)
    powers = np.cumprod(np.full(int(spans.max()), BASE, np.uint64))
    hashes = np.add.reduceat(BYTE_VALUES[body[first:]] * powers[place], starts - first)
    return mix(hashes), np.searchsorted(bounds, starts, "right") - 1
