"""SetSketch registers of word shingles.

Each register keeps the least of a family of hashed values over a set, turned
into an exponential variable and rounded on a logarithmic scale. Registers of
a union are the larger ones of both sets, so sketches merge; and the chance
that two registers agree is close to the similarity of the sets, so bands of
registers find similar sets.
"""

from __future__ import annotations

import numpy as np
from pandas.util import hash_array

SHINGLE_WORDS = 5

# Two sets with this percentage of common shingles share none of so many bands
# with a chance below one in a million.
BAND_REGISTERS = 5
BANDS = {85: 24, 80: 35}
REGISTERS = BAND_REGISTERS * max(BANDS.values())

# The scale of the registers: base, rate of the exponential and largest value.
BASE = 1.001
RATE = 20.0
LARGEST = (1 << 16) - 1

# A similarity is ruled out when it makes the registers less likely than the
# best one by this factor, as a natural logarithm.
RULED_OUT = 16.0

_RANDOM = np.random.default_rng(8191)
_FACTORS = _RANDOM.integers(0, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 1 << 63, REGISTERS, np.uint64) * np.uint64(2)
_PLACES = _RANDOM.integers(0, 1 << 63, SHINGLE_WORDS + 1, np.uint64) * np.uint64(2) + np.uint64(1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text.

    Words are separated by ASCII white space and compared with A-Z in lower
    case. A text of fewer words than a shingle is one shingle as a whole.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = hash_array(np.array(words, dtype=object), categorize=False)
    length = min(len(words), SHINGLE_WORDS)
    n = len(words) - length + 1
    mixed = np.full(n, length, np.uint64) * _PLACES[-1]
    for place in range(length):
        mixed += hashes[place : place + n] * _PLACES[place]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _SPREAD
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def bands_for(percent: int) -> int:
    """How many bands find the sets with at least this percentage of common shingles."""
    for least, bands in BANDS.items():
        if percent >= least:
            return bands
    raise ValueError(f"the bands find pairs from {min(BANDS)} percent on")


def sketch(hashes: np.ndarray, bands: int) -> np.ndarray:
    """The registers of a set that is not empty."""
    registers = BAND_REGISTERS * bands
    least = np.full(registers, np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), 1024):
        values = hashes[start : start + 1024, None] * _FACTORS[:registers]
        values += _OFFSETS[:registers]
        np.minimum(least, values.min(axis=0), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LARGEST).astype("<u2")


def _larger(share: np.ndarray) -> np.ndarray:
    """The chance that one register is larger, from the share of the union that only its set has."""
    return -np.log1p(-np.clip(share, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)


def may_reach(similarity: float, size: int, registers: np.ndarray, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which other sets may be at least this similar, by the joint likelihood of both sketches.

    The similarity is the only unknown, since set sizes are known exactly.
    """
    larger = (registers > others).sum(axis=1)
    smaller = (registers < others).sum(axis=1)
    equal = len(registers) - larger - smaller
    share = size / (size + sizes)
    most = np.minimum(share, 1 - share) / np.maximum(share, 1 - share)
    best = np.full(len(sizes), -np.inf)
    reached = np.full(len(sizes), -np.inf)
    for j in (*np.linspace(0, similarity, 9, endpoint=False), *np.linspace(similarity, 1, 5)):
        at = np.minimum(j, most)
        up, down = _larger(share - (1 - share) * at), _larger(1 - share - share * at)
        likelihood = sum(n * np.log(np.maximum(p, 1e-12)) for n, p in ((larger, up), (smaller, down), (equal, 1 - up - down)))
        best = np.maximum(best, likelihood)
        if j >= similarity:
            reached = np.maximum(reached, likelihood)
    return (most >= similarity * (1 - 1e-12)) & (reached >= best - RULED_OUT)
