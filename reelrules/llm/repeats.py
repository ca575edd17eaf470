"""Finding strings that an earlier document holds too, without moving every string.

A window is ``length`` consecutive units (bytes or words) of one document. Anchors are shorter strings chosen
so that equal windows hold an equal anchor at the same place. Each anchor stands for the windows around it:

1. every anchor is sent as two hashes of 64 bits, of itself and of the stretch that its windows cover. Where a
   smaller document has the same of both, all its windows are repeats. That settles nearly all copied text.
2. anchors that occur in different stretches are contested. Only of these, the first document of each
   stretch sends its windows to be compared.

Anchors are dealt out by their hash, packed into one row for each batch of documents and part, and equal
stretches within a batch are settled there, so copies are thinned out before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from reelrules.llm.staging import written
from reelrules.llm.text import Slice, frugal, mix, release_memory, slices

# Bytes of text whose copies are settled before they are sent.
PIECE = 2 << 20
# Ids that are null sort last; such documents cover no other one of their kind.
LAST = 2**63 - 1
_ENTRY = "part int, ids binary, tags binary, counts binary"
# Marks the number of an anchor that a copy in the same batch has settled.
_KNOWN = np.uint32(1 << 31)


@dataclass
class Anchors:
    """Anchors in order: their document's row, the first and last window start they stand for, two hashes."""

    owner: np.ndarray
    first: np.ndarray
    last: np.ndarray
    key: np.ndarray
    stretch: np.ndarray

    def numbers(self) -> np.ndarray:
        """Each anchor's number within its document."""
        at = np.arange(len(self.owner))
        return at - np.maximum.accumulate(np.where(np.diff(self.owner, prepend=-1) != 0, at, 0))


def binaries(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary column whose row i holds ``values[cuts[i]:cuts[i + 1]]``."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def joined(column: pa.Array | pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in column), kind)


def groups(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal rows start, and the length at the end."""
    n = len(keys[0])
    if not n:
        return np.zeros(1, np.int64)
    new = np.zeros(n, bool)
    new[0] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.append(np.flatnonzero(new), n)


def deal(part: np.ndarray, owner: np.ndarray, ids: np.ndarray, tags: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row a part with the entries' documents, how many entries each has, and the entries' columns."""
    order = np.lexsort((owner, part))
    part, owner = part[order], owner[order]
    rows, docs = groups(part), groups(part, owner)
    starts = docs[:-1]
    cuts = np.searchsorted(starts, rows)
    arrays = [pa.array(part[rows[:-1]].astype(np.int32)), binaries(ids[owner[starts]], cuts), binaries(tags[owner[starts]], cuts),
              binaries(np.diff(docs).astype(np.int32), cuts), *(binaries(x[order], rows) for x in columns.values())]
    return pa.RecordBatch.from_arrays(arrays, ["part", "ids", "tags", "counts", *columns])


def dealt(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The document id and tag of every entry of a part."""
    counts = joined(table["counts"], "i4")
    return np.repeat(joined(table["ids"], "i8"), counts), np.repeat(joined(table["tags"], "i4"), counts)


def by_document(sent: DataFrame, compare: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]],
                kind: str, parts: int) -> DataFrame:
    """Compare each part, then gather the findings: one row a document (``id``, ``tag``, ``found``).

    ``compare`` gives the document id, tag and value (of the numpy type ``kind``) of each finding. They travel
    packed, one row for each part and group of documents: a row for each part and document would make a
    document's rows grow with the number of parts.
    """
    def find(table: pa.Table) -> pa.Table:
        ids, tags, values = compare(table)
        release_memory()
        order = np.lexsort((tags, ids))
        ids, tags = ids[order], tags[order]
        cuts = groups(ids, tags)
        owner = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        group = (mix(ids.astype(np.uint64) ^ tags.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
        return pa.Table.from_batches([deal(group, owner, ids[cuts[:-1]], tags[cuts[:-1]], {"found": values[order]})])

    def gather(table: pa.Table) -> pa.Table:
        release_memory()
        ids, tags = dealt(table)
        order = np.lexsort((tags, ids))
        ids, tags = ids[order], tags[order]
        cuts = groups(ids, tags)
        return pa.table({"id": ids[cuts[:-1]], "tag": tags[cuts[:-1]], "found": binaries(joined(table["found"], kind)[order], cuts)})

    found = sent.groupBy("part").applyInArrow(find, f"{_ENTRY}, found binary")
    return found.groupBy("part").applyInArrow(gather, "id long, tag int, found binary")


def keyed(docs: DataFrame, doc_id: str, text: str, carry: list[str]) -> DataFrame:
    """``id``, ``tag``, ``text`` and ``rest``: the tag tells rows with the same id apart by their text."""
    body = F.coalesce(docs[text], F.lit(""))
    return docs.select(F.coalesce(docs[doc_id].cast("long"), F.lit(LAST)).alias("id"), F.hash(body).alias("tag"), body.alias("text"),
                       F.struct(F.lit(0).alias("_"), *(docs[x] for x in carry)).alias("rest"))


def settle(docs: DataFrame, anchors: Callable[[Slice], Anchors], parts: int) -> DataFrame:
    """Step 1: ``id``, ``tag`` and ``hits``, the numbers of anchors that are covered or contested."""
    @frugal
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", PIECE):
                ids, tags = (batch.column(x)[piece.rows].to_numpy() for x in ("id", "tag"))
                found = anchors(piece)
                if not len(found.owner):
                    continue
                key, number, stretch = found.key.copy(), found.numbers().astype(np.uint32), found.stretch.copy()
                order = np.lexsort((ids[found.owner], stretch, key))
                runs = groups(key[order], stretch[order])
                least = np.repeat(ids[found.owner[order[runs[:-1]]]], np.diff(runs))
                repeat = np.zeros(len(order), bool)
                repeat[order] = ids[found.owner[order]] > least
                part = (key % np.uint64(parts)).astype(np.int64)
                # Copies within the batch only pass through; without their hashes they take little room.
                number[repeat] |= _KNOWN
                key[repeat] = stretch[repeat] = 0
                yield deal(part, found.owner, ids, tags, {"keys": key, "numbers": number, "stretches": stretch})

    def compare(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, tags = dealt(table)
        key, number, stretch = (joined(table[x], kind) for x, kind in (("keys", "u8"), ("numbers", "u4"), ("stretches", "u8")))
        known, number = number >= _KNOWN, (number & ~_KNOWN).astype(np.int32)
        order = np.flatnonzero(~known)
        order = order[np.lexsort((ids[order], stretch[order], key[order]))]
        runs = groups(key[order], stretch[order])
        least = np.repeat(ids[order[runs[:-1]]], np.diff(runs))
        covered = known.copy()
        covered[order] = ids[order] > least
        # Of the others, those whose anchor stands in another stretch of another document.
        rest = order[~covered[order]]
        runs = groups(key[rest])
        contested = np.zeros(len(ids), bool)
        if len(rest):
            low, high = (np.repeat(f.reduceat(ids[rest], runs[:-1]), np.diff(runs)) for f in (np.minimum, np.maximum))
            contested[rest] = low < high
        keep = covered | contested
        return ids[keep], tags[keep], number[keep] * 2 + contested[keep]

    sent = docs.mapInArrow(send, f"{_ENTRY}, keys binary, numbers binary, stretches binary")
    return by_document(sent, compare, "i4", parts).withColumnRenamed("found", "hits")


def split_hits(hits: pa.Array, anchors: Anchors, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of a slice that step 1 found ``covered`` and ``contested``."""
    start = np.searchsorted(anchors.owner, np.arange(rows))
    covered, contested = np.zeros(len(anchors.owner), bool), np.zeros(len(anchors.owner), bool)
    for i, found in enumerate(hits):
        if found.is_valid:
            codes = np.frombuffer(found.as_buffer(), "i4")
            covered[start[i] + codes[codes % 2 == 0] // 2] = True
            contested[start[i] + codes[codes % 2 == 1] // 2] = True
    return covered, contested


def marked(length: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of ``length`` units lie in one of the spans ``first`` to ``last`` (not included)."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last, -1)
    return np.cumsum(change[:-1]) > 0


def find_repeats(docs: DataFrame, doc_id: str, text: str, anchors: Callable[[Slice], Anchors], length: int,
                 send: Callable[[Slice, Anchors], dict[str, np.ndarray]], send_fields: str,
                 compare: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]], cut: Callable[[Slice, np.ndarray, np.ndarray], list[pa.Array]],
                 cut_fields: str, carry: list[str]) -> DataFrame:
    """Run both steps and hand every text with its repeated windows to ``cut``.

    ``send`` gives the part, owner and columns of the contested anchors' windows; ``compare`` gets those of a
    part and returns the document id, tag and bounds of runs of repeated windows (start, counted from the
    document's first unit, and number, as one 64-bit value). ``cut`` gets a slice, and the first unit and end of each repeat. The
    columns named in ``carry`` come along unchanged.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = keyed(docs, doc_id, text, carry)
    hits = written(settle(rows.select("id", "tag", "text"), anchors, parts), "anchor-hits")
    # The texts are shuffled once: both uses of this join share the exchange.
    found = rows.join(hits, ["id", "tag"], "left")

    @frugal
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("hits").is_valid())
            for piece in slices(batch, "text", PIECE):
                ids, tags = (batch.column(x)[piece.rows].to_numpy() for x in ("id", "tag"))
                every = anchors(piece)
                _, contested = split_hits(batch.column("hits")[piece.rows], every, len(piece))
                if contested.any():
                    some = Anchors(*(getattr(every, x)[contested] for x in ("owner", "first", "last", "key", "stretch")))
                    columns = send(piece, some)
                    part = (columns.pop("key") % np.uint64(parts)).astype(np.int64)
                    yield deal(part, columns.pop("owner"), ids, tags, columns)

    runs = found.select("id", "tag", "text", "hits", "rest").mapInArrow(windows, f"{_ENTRY}, {send_fields}")
    runs = by_document(runs, compare, "i8", parts).withColumnRenamed("found", "runs")

    @frugal
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", PIECE):
                ids = batch.column("id")[piece.rows]
                hits, runs = (batch.column(x)[piece.rows] for x in ("hits", "runs"))
                first = last = np.zeros(0, np.int64)
                if hits.null_count < len(piece):
                    every = anchors(piece)
                    covered, _ = split_hits(hits, every, len(piece))
                    first, last = every.first[covered], every.last[covered] + length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids.to_numpy(), mask=ids.to_numpy() == LAST), *cut(piece, first, last, runs), batch.column("rest")[piece.rows]],
                    ["doc_id", *(x.split()[0] for x in cut_fields.split(", ")), "rest"])

    out = found.join(runs, ["id", "tag"], "left").select("id", "text", "hits", "runs", "rest")
    out = out.mapInArrow(remove, f"doc_id long, {cut_fields}, rest {rows.schema['rest'].dataType.simpleString()}")
    return out.select(*(x for x in out.columns if x != "rest"), *(F.col("rest")[x].alias(x) for x in carry))


def run_spans(runs: pa.Array, begins: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the repeats in a ``runs`` column; ``begins`` has each document's first unit."""
    first, last = [], []
    for begin, found in zip(begins, runs):
        if found.is_valid:
            pairs = np.frombuffer(found.as_buffer(), "i4").reshape(-1, 2).astype(np.int64)
            first.append(begin + pairs[:, 0])
            last.append(first[-1] + pairs[:, 1] + length - 1)
    return (np.concatenate(first), np.concatenate(last)) if first else (np.zeros(0, np.int64),) * 2
