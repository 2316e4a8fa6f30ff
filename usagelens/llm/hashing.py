"""Hashes of all words of a string column at once, straight from its UTF-8 bytes."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from usagelens.llm.batches import text_offsets

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
FACTOR = 0x9E3779B97F4A7C15  # odd, so that its powers can be divided out modulo 2**64
KEPT_POWERS = 1 << 20  # 16 MB per worker; only longer texts need more, and only while they are hashed


@cache
def _byte_values() -> np.ndarray:
    """A fixed random number per byte; capital ASCII letters have those of the small ones."""
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the factor and of its inverse; only a table of fixed size is kept."""
    return _kept_powers() if size <= KEPT_POWERS else _new_powers(size)


@cache
def _kept_powers() -> tuple[np.ndarray, np.ndarray]:
    return _new_powers(KEPT_POWERS)


def _new_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(FACTOR, -1, 1 << 64)
    found = []
    for base in (FACTOR, inverse):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        found.append(np.multiply.accumulate(steps))
    return found[0], found[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in turn, and where each text's words begin (and the last end).

    Words are parted by ASCII white space and compared without regard to the case of A-Z. NULL
    has no words.
    """
    ends = text_offsets(column)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    inside = np.ones(len(data) + 2, bool)
    inside[[0, -1]] = False
    inside[1:-1] = ~np.isin(data, np.frombuffer(SPACES, np.uint8))
    new_text = np.zeros(len(data) + 1, bool)
    new_text[ends] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | new_text[:-1]))
    stops = np.flatnonzero(inside[1:-1] & (~inside[2:] | new_text[1:])) + 1
    powers, inverses = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * powers[:len(data)], out=sums[1:])
    hashes = (sums[stops] - sums[starts]) * inverses[starts]
    return mixed(hashes + (stops - starts).astype(np.uint64)), np.searchsorted(starts, ends)


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``width``-word shingles of each text.

    A text with fewer words is one shingle; one without words has none.
    """
    words, first = word_hashes(column)
    rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        rolled = mixed(rolled + words[i:len(words) - width + 1 + i])
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            sets.append(np.unique(rolled[a:b - width + 1]))
        else:
            short = np.full(min(b - a, 1), b - a, np.uint64)
            for w in words[a:b]:
                short = mixed(short + w)
            sets.append(short)
    return sets
