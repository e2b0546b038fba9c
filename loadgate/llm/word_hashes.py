"""64-bit hashes of words, and of runs of words within a sequence."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=32)
def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the base and of its inverse."""
    powers = np.full((2, n), [[_BASE], [_INVERSE]], dtype=np.uint64)
    powers[:, 0] = 1
    return np.cumprod(powers, axis=1, out=powers)


class RunHashes:
    """Hashes of any runs within a sequence of word hashes, which don't
    depend on where a run lies. They are polynomials modulo 2**64."""

    def __init__(self, words: np.ndarray):
        self.powers, self.inverses = _powers(1 << (len(words) + 1).bit_length())
        self.sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * self.powers[: len(words)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the words from each start to each end (exclusive)."""
        return (self.sums[ends] - self.sums[starts]) * self.inverses[starts]

    def joined(self, first: np.ndarray, length: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Hash of a run with hash ``first`` and so many words, followed by
        a run with hash ``second``."""
        return first + second * self.powers[length]


_OF_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word, a run of bytes without ASCII white space.

    Equal words have equal hashes in every text. All words of a text are
    hashed at once, and none is remembered.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return mixed(RunHashes(_OF_BYTE[data]).of(starts, ends) + (ends - starts).astype(np.uint64)), starts
