"""Vectorised words and hashes over Arrow batches of texts.

A text's words are its maximal runs of bytes other than the space and the bytes 0x09 to 0x0D,
taken over its UTF-8 encoding. Hashes are 64-bit polynomials over a fixed random byte table,
so equal words and equal windows hash alike in every task and in every run.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

SLICE_BYTES = 4 << 20
# For operators whose working arrays take some thirty times as much memory.
SMALL_SLICE = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_BYTE_CODES = np.random.RandomState(20240229).randint(1, 2**63, 256).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = -(-n // 65536) * 65536
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.ones(size, np.uint64)
            filled = 1
            while filled < size:
                step = np.uint64(pow(base, filled, 2**64))
                table[filled:2 * filled] = table[:min(filled, size - filled)] * step
                filled *= 2
            tables.append(table)
        _powers = tuple(tables)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Spans:
    """Hashes of any spans of a sequence of codes."""

    def __init__(self, codes: np.ndarray):
        up, self.down = _power_tables(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def every(self, length: int) -> np.ndarray:
        """The hash of each span of ``length`` codes."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:length + n] - self.sums[:n]) * self.down[:n])


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of ``codes[start:end]`` for each pair of bounds."""
    return Spans(codes)(starts, ends)


def byte_codes(data: np.ndarray) -> np.ndarray:
    """The random code of each byte, to be hashed in spans."""
    return _BYTE_CODES[data]


@dataclass
class Words:
    """Words of several texts in order. ``first[i]:first[i + 1]`` are those of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, between: np.ndarray = IS_SPACE) -> Words:
    """The words of the texts ``data[offsets[i]:offsets[i + 1]]``.

    ``lower`` folds A to Z; ``between`` marks the byte values that separate words.
    """
    if lower:
        data = LOWER_ASCII[data]
    inside = ~between[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return Words(starts, ends, span_hashes(byte_codes(data), starts, ends), np.searchsorted(starts, offsets))


def window_hashes(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of ``length`` words that lies within one text."""
    at = np.arange(len(found.hashes))
    last = np.repeat(found.first[1:], np.diff(found.first))
    at = at[at + length <= last]
    return at, span_hashes(found.hashes, at, at + length)


@dataclass
class Slice:
    """Some consecutive rows of a batch with the bytes of their texts."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Split a batch where its texts add up to ``limit`` bytes; one longer text stands alone."""
    texts = batch.column(column).cast(pa.large_binary())
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), n)
        low, high = offsets[start], offsets[stop]
        yield Slice(slice(start, stop), data[low:high], offsets[start:stop + 1] - low)
        start = stop


def release_memory() -> None:
    """Hand memory that is no longer in use back to the system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def frugal(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A map over batches that releases its memory at the end: its worker lives on, idle, beside those of other steps."""
    @functools.wraps(run)
    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    return wrapped


def id_and_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *more: Column) -> DataFrame:
    """Only the id and the text (null: empty) under fixed names, whatever else the table holds."""
    return docs.select(docs[doc_id].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"), *more)
