"""Counting 64-bit keys in bounded memory, and looking them up again.

Tasks count what they see and hand the counts on as rows, which Spark adds up. The most frequent keys come back
to every task in a table of bounded size; whatever is not in it is joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

ROWS = 1 << 18


class Tally:
    """Gathers keys; ``full`` and ``rest`` give each distinct one with its count, then start anew."""

    def __init__(self, limit: int = 4_000_000):
        self.limit, self.held, self.size = limit, [], 0

    def add(self, keys: np.ndarray) -> None:
        self.held.append(keys)
        self.size += len(keys)

    def full(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.size >= self.limit:
            yield from self.rest()

    def rest(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.size:
            keys = np.concatenate(self.held)
            self.held, self.size = [], 0
            keys.sort()
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            keys, counts = keys[first].astype(np.uint64).view(np.int64), np.diff(np.append(first, len(keys)))
            for i in range(0, len(keys), ROWS):
                yield keys[i:i + ROWS], counts[i:i + ROWS]


class HashIndex:
    """Finds the places of many keys in an array of distinct ones at once."""

    _MIX = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, keys: np.ndarray):
        bits = max(4, (2 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.places = np.full(1 << bits, -1, np.int32)
        keys = keys.astype(np.uint64)
        slot, todo = self._slots(keys), np.arange(len(keys), dtype=np.int32)
        while len(todo):
            free = todo[self.places[slot[todo]] < 0]
            self.places[slot[free]] = free
            todo = todo[self.places[slot[todo]] != todo]
            slot[todo] = (slot[todo] + 1) & self.mask
        self.keys = keys[self.places] if len(keys) else np.zeros(1 << bits, np.uint64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * self._MIX) >> self.shift).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 where it is missing."""
        keys = keys.astype(np.uint64, copy=False)
        slot = self._slots(keys)
        out = self.places[slot]
        todo = np.flatnonzero((out >= 0) & (self.keys[slot] != keys))
        while len(todo):
            slot[todo] = (slot[todo] + 1) & self.mask
            out[todo] = self.places[slot[todo]]
            todo = todo[(out[todo] >= 0) & (self.keys[slot[todo]] != keys[todo])]
        return out


def most_frequent(counts: DataFrame, rows: int) -> pa.Table:
    """The most frequent keys of ``counts`` (``key``, ``n``), at most ``rows`` of them."""
    step = F.floor(F.log2("n") * 16)
    found = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    total, least = 0, None
    for at, size in found:
        total += size
        if total > rows:
            break
        least = at
    return counts.where(F.lit(False) if least is None else step >= least).select("key", "n").toArrow()


def numbers(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).to_numpy().astype(np.int64, copy=False)


class BitSet:
    """A set of 64-bit keys in bounded memory: keys that were added are always found, others rarely."""

    LARGEST = 1 << 28

    def __init__(self, keys: DataFrame):
        size = min(self.LARGEST, 1 << max(16, (16 * keys.count()).bit_length()))
        bit = F.col("key").bitwiseAND(F.lit(size - 1))
        words = keys.groupBy(F.shiftright(bit, 6).alias("word")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow()
        packed = np.zeros(size // 64, np.int64)
        packed[numbers(words, "word")] = numbers(words, "bits")
        self.mask, self.bits = np.uint64(size - 1), packed.view(np.uint8)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        bit = keys & self.mask
        return (self.bits[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
