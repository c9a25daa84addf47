"""Sets of word shingles as 64-bit hashes, and names under which similar sets meet."""

from __future__ import annotations

import math

import numpy as np

#: A letter table and an odd base make one number of any run of bytes.
_LETTERS = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Values that a name is made of: more of them keep unlike sets apart.
VALUES_PER_NAME = 6
#: Chance that two sets at the threshold share no name.
MISSED = 1e-6


class Shingler:
    """Shingles of ``words`` words. Words are what white space (ASCII) separates, with A-Z in lower case."""

    def __init__(self, words: int):
        self.words = words
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if size > len(self._powers):
            size = 1 << size.bit_length()
            base, inverse = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
            base[0] = inverse[0] = 1
            self._powers, self._inverses = np.cumprod(base), np.cumprod(inverse)

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted hashes of the distinct shingles; a shorter text is one shingle, an empty one has none."""
        data = b" ".join((text or "").encode("utf-8", "replace").translate(_LOWER).split())
        if not data:
            return np.zeros(0, np.uint64)
        letters = np.frombuffer(data, np.uint8)
        self._grow(len(letters))
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(_LETTERS[letters] * self._powers[:len(letters)], out=sums[1:])
        spaces = np.flatnonzero(letters == 32)
        starts, ends = np.append(0, spaces + 1), np.append(spaces, len(letters))
        count = max(1, len(starts) - self.words + 1)
        starts, ends = starts[:count], ends[-count:]
        return np.unique(mixed((sums[ends] - sums[starts]) * self._inverses[starts]))


def mixed(x: np.ndarray) -> np.ndarray:
    """The same numbers with all bits stirred."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def names_needed(similarity: float) -> int:
    """How many names two sets of this Jaccard similarity need to share one almost surely."""
    return max(1, math.ceil(math.log(MISSED) / math.log(1 - min(similarity, 0.999) ** VALUES_PER_NAME)))


def names(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` names for each set (none of them empty), made of smallest values under random orders."""
    rng = np.random.default_rng(5)
    turns, factors = rng.integers(0, 2**32, (2, count * VALUES_PER_NAME), np.uint32)
    values, starts = np.concatenate(sets).astype(np.uint32), np.cumsum([0, *map(len, sets[:-1])])
    found, work = np.zeros((len(sets), count), np.uint64), np.empty_like(values)
    for k, (turn, factor) in enumerate(zip(turns, factors | np.uint32(1))):
        np.multiply(np.bitwise_xor(values, turn, out=work), factor, out=work)
        least = np.minimum.reduceat(work, starts).astype(np.uint64)
        found[:, k // VALUES_PER_NAME] = mixed(found[:, k // VALUES_PER_NAME] + least + np.uint64(k))
    return found.view(np.int64)
