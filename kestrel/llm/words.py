"""Hashes of the words of many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of other characters than these (white space of ASCII).
WORD = r"[^\x20\x09-\x0D]+"
_SPACES = {ord(c): ord(" ") for c in "\t\n\x0b\x0c\r"}
_PLAIN = bytes(_SPACES.get(c, c) for c in range(256))
_FOLDED = _PLAIN.lower()  # bytes.lower changes A-Z only
_AT_ONCE = 1 << 19
_BASE = 0x9E3779B97F4A7C15


def word_count(text: Column) -> Column:
    """The number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse modulo 2 ** 64."""
    steps = np.full((2, size), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.cumprod(steps, axis=1))


class Substrings:
    """Hashes of any substrings of ``data``, each from two sums over its prefixes."""

    def __init__(self, data: np.ndarray):
        size = max(_AT_ONCE, 1 << (len(data)).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = (ends - starts).astype(np.uint64)
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + lengths * np.uint64(_BASE | 2))


def word_hashes(texts: list[bytes], fold: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts in order, and where each text's words begin (and the last end).

    ``fold`` makes A-Z equal to a-z.
    """
    data = b" ".join(texts).translate(_FOLDED if fold else _PLAIN) + b" "
    hashes, places, at = [], [], 0
    while at < len(data):
        end = len(data) if at + _AT_ONCE >= len(data) else data.rfind(b" ", at, at + _AT_ONCE) + 1 or data.find(b" ", at + _AT_ONCE) + 1
        part = np.frombuffer(data, np.uint8, end - at, at)
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = part != 32
        turns = np.flatnonzero(np.diff(inside))
        hashes.append(Substrings(part).hashes(turns[::2], turns[1::2]))
        places.append(turns[::2] + at)
        at = end
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), np.concatenate([[0], np.cumsum(lengths)]))
