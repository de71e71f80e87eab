"""Words and word-window hashes, as Spark columns and as numpy arrays inside tasks.

A word is a run of characters other than the ASCII white space ``\\x20`` and ``\\x09``-``\\x0D``. Null texts
have no words.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null, empty and blank texts."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, UPPER, UPPER.lower())


class WordHashes(dict):
    """64-bit hashes of words, kept while a task runs; long words are hashed anew each time."""

    def __init__(self, limit: int = 1_000_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value

    def of(self, text: str | None, lower: bool = False) -> np.ndarray:
        """One hash per word of ``text``. ``bytes.split`` and ``bytes.lower`` know ASCII only, as words need."""
        raw = (text or "").encode("utf-8", "surrogatepass")
        found = (raw.lower() if lower else raw).split()
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that any of their bits can deal them out."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_MIX[1])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_MIX[2])
    return values ^ (values >> np.uint64(31))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for each run of ``size`` consecutive words; none if there are fewer words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(_MIX[0]) + hashes[i : i + count]
        total ^= total >> np.uint64(32)
    return mixed(total)
