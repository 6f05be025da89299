"""Words of a text and 64-bit hashes of word sequences, computed for a whole text at once.

A word is a run of characters other than blank, tab and line ends. Equal words have equal hashes in
every process. Memory is about 50 bytes per byte of the longest text.
"""

from __future__ import annotations

import numpy as np

#: Odd multiplier of the rolling hash, and its inverse modulo 2**64.
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)
MIXER = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, np.uint64)
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(2 * n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIXER
    return h ^ (h >> np.uint64(29))


def sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``spans`` hashes any run of ``values``."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(BASE, len(values)), out=out[1:])
    return out


def spans(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the runs from ``start`` up to ``end``; equal runs have equal hashes anywhere."""
    return _mixed((prefix[end] - prefix[start]) * _power(INVERSE, len(prefix))[start])


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text."""
    codes = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.diff(inside)
    return spans(sums(_BYTES[codes]), np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, or of the whole text if it has fewer."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    start = np.arange(len(hashes) - size + 1)
    return spans(sums(hashes), start, start + size)
