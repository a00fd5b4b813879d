"""Vectorised hashes of words and runs of words, and a filter of fixed size
over hashes, for functions that run in Python on executors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BYTE_FACTOR, WORD_FACTOR = 0x5851F42D4C957F2D, 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
#: log2 of the bits in a filter: 32 MB, however many hashes go in.
FILTER_BITS = 28


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


class WordHasher:
    """Hashes of the words of a text and of runs of them: sums of values times
    powers of an odd factor, so that any run costs one subtraction."""

    def __init__(self) -> None:
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * MIX)
        self.space = np.zeros(256, bool)
        self.space[[0x20, *range(0x09, 0x0E)]] = True
        self.powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _powers(self, factor: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Powers of a factor and of its inverse modulo 2**64."""
        if len(self.powers.get(factor, ((),))[0]) < n:
            size = max(2 * n, 1 << 14)
            both = (np.full(size, f, np.uint64) for f in (factor, pow(factor, -1, 1 << 64)))
            self.powers[factor] = tuple(np.cumprod(f) for f in both)
        up, down = self.powers[factor]
        return up[:n], down

    def words(self, data: bytes) -> np.ndarray:
        """One hash for each word of a UTF-8 text."""
        raw = np.frombuffer(data, np.uint8)
        if not len(raw):
            return np.zeros(0, np.uint64)
        up, down = self._powers(BYTE_FACTOR, len(raw))
        edges = np.flatnonzero(np.diff(self.space[raw], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.values[raw] * up)))
        return mix((sums[ends] - sums[starts]) * down[starts])

    def runs(self, words: np.ndarray, n: int) -> np.ndarray:
        """One hash for each run of ``n`` words, by where it starts."""
        if len(words) < n:
            return np.zeros(0, np.uint64)
        up, down = self._powers(WORD_FACTOR, len(words))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up)))
        return mix((sums[n:] - sums[:-n]) * down[: len(words) - n + 1])


def hash_filter(hashes: DataFrame, column: str, size: int = FILTER_BITS) -> np.ndarray:
    """A Bloom filter of the 64-bit hashes in a column. Its size never changes;
    more hashes only let more others through, so what passes must be checked by
    a join. Spark sets the bits; at most 2**size of them, packed by 64, come to
    the driver."""
    h = F.col(column)
    bits = F.array(F.shiftrightunsigned(h, 64 - size), h.bitwiseAND(F.lit((1 << size) - 1)))
    bits = hashes.select(F.explode(bits).alias("bit"))
    packed = bits.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("word")).toArrow()
    found = np.zeros(1 << (size - 6), np.int64)
    found[packed["at"].to_numpy()] = packed["word"].to_numpy()
    return found.view(np.uint64)


def may_hold(filter_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False where a hash is surely not in the filter."""
    size = len(filter_).bit_length() + 5
    is_set = lambda bit: (filter_[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
    found = is_set(hashes >> np.uint64(64 - size))
    first = np.flatnonzero(found)  # mostly few, and each look into the filter costs
    found[first] = is_set(hashes[first] & np.uint64((1 << size) - 1))
    return found
