"""64-bit hashes of the words in a block of texts, computed for the whole block at once."""

from __future__ import annotations

import numpy as np

STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
UNSTEP = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

_BYTE = np.random.default_rng(20240229).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A to Z count as a to z
_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits; different inputs stay different."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums of values[i] * STEP**i before each position, whose differences give the hash of any stretch."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(STEP, len(values)), out=sums[1:])
    return sums


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts in ``data``, and its hash.  Words end at blanks and at text ends; A-Z count as a-z."""
    word = ~_BLANK[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = running_sums(_BYTE[data])
    return starts, mix((sums[ends] - sums[starts]) * powers(UNSTEP, len(data) + 1)[starts])


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on, A to Z counting as a to z."""
    known, factor, size = [_BYTE[data]], [np.array([STEP])], 1
    while 2 * size <= length:
        known.append(known[-1][:-size] * factor[-1] + known[-1][size:])
        factor.append(factor[-1] * factor[-1])
        size *= 2
    out = np.zeros(max(len(data) - length + 1, 0), np.uint64)
    at = 0
    for level in reversed(range(len(known))):
        if at + (1 << level) <= length:
            out = out * factor[level] + known[level][at:at + len(out)]
            at += 1 << level
    return mix(out)
