"""Removing byte strings that an earlier document holds, by sorting suffixes.

Strings can only repeat where a rare-enough anchor repeats, so just the suffixes around contested anchors
(see :mod:`reelrules.llm.repeats`) are sorted, dealt out by anchor. They are sorted deep-shallow: a multikey
quicksort orders them by their first two eight-byte keys; suffixes that still tie have long common prefixes
and are ordered by blind tries, which look at one byte for each branch. Suffixes that share ``length`` bytes
end in one leaf.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from reelrules.llm.repeats import Anchors, dealt, find_repeats, groups, joined, marked, run_spans
from reelrules.llm.text import Slice, Spans, byte_codes

# Bytes of an anchor: the one with the smallest hash in each window.
ANCHOR = 20
SHALLOW = 16
_BYTE_STEPS = np.array([1 << 8 * i for i in range(8)], np.uint64)


def keys_at(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number that sorts like them; ``data`` must go on that far."""
    view = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))
    return view[at].astype(np.uint64)


def equal_suffixes(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``at`` by their first ``length`` bytes.

    Returns their order and, for each place in it, the number of its group of equal suffixes.
    """
    data = np.append(data, np.zeros(length + 8, np.uint8))
    order = np.argsort(keys_at(data, at))
    first = keys_at(data, at[order])
    # Multikey step: the next key only matters among equals.
    bounds = groups(first)
    tie = np.repeat(np.diff(bounds) > 1, np.diff(bounds))
    run = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    places = np.flatnonzero(tie)
    second = np.zeros(len(order), np.uint64)
    second[places] = keys_at(data, at[order[places]] + 8)
    moved = places[np.lexsort((second[places], run[places]))]
    order[places], second[places] = order[moved], second[moved]
    new = np.zeros(len(order), bool)
    new[groups(run, second)[:-1]] = True

    # Blind tries, all level by level: a node is a run of suffixes with a common prefix.
    bounds = groups(np.cumsum(new))
    tie = np.repeat(np.diff(bounds) > 1, np.diff(bounds))
    places = np.flatnonzero(tie)
    while len(places):
        bounds = np.append(np.flatnonzero(new[places]), len(places))
        sizes = np.diff(bounds)
        here = at[order[places]]
        head = np.repeat(here[bounds[:-1]], sizes)
        shared = np.full(len(places), length)
        open_ = np.arange(len(places))
        for depth in range(SHALLOW, length, 8):
            differ = keys_at(data, here[open_] + depth) ^ keys_at(data, head[open_] + depth)
            apart = differ != 0
            # The first byte that differs holds the highest bit that differs.
            byte = 8 - np.searchsorted(_BYTE_STEPS, differ[apart], "right")
            shared[open_[apart]] = np.minimum(length, depth + byte)
            open_ = open_[~apart]
            if not len(open_):
                break
        skip = np.repeat(np.minimum.reduceat(shared, bounds[:-1]), sizes)
        branch = skip < length
        places, here, skip = places[branch], here[branch], skip[branch]
        if not len(places):
            break
        node = np.cumsum(new[places])
        letter = data[here + skip]
        turn = np.lexsort((letter, node))
        order[places], letter = order[places[turn]], letter[turn]
        starts = groups(node, letter)
        new[places[starts[:-1]]] = True
        more = np.repeat(np.diff(starts) > 1, np.diff(starts))
        places = places[more]
    return order, np.cumsum(new)


def remove_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Each document without the bytes in strings of ``length`` that a document of smaller id holds too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept`` (the other bytes).
    Strings are judged on the input and never cross documents. Null and empty texts have no bytes. Rows with
    equal ids don't cover each other; null ids come last. ``length`` must be at least 40.
    """
    if length < 2 * ANCHOR:
        raise ValueError("length must be at least 40")

    def anchors(part: Slice) -> Anchors:
        n = len(part.data)
        none = np.zeros(0, np.int64)
        if n < length:
            return Anchors(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
        spans = Spans(byte_codes(part.data))
        hashes = spans.every(ANCHOR)
        # The leftmost smallest hash in each window, by doubling the width.
        low = hashes & ~np.uint64(0xFFFFFFFF) | np.arange(len(hashes), dtype=np.uint64)
        width, target = 1, length - ANCHOR + 1
        while width < target:
            step = min(width, target - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        ends = np.repeat(part.offsets[1:], np.diff(part.offsets))[:len(low)]
        window = np.flatnonzero(np.arange(len(low)) + length <= ends)
        at = (low[window] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        runs = groups(at)
        at, first, last = at[runs[:-1]], window[runs[:-1]], window[runs[1:] - 1]
        stretch = spans(first, last + length) ^ ((at - first) * 256 + last - first).astype(np.uint64) << np.uint64(32)
        return Anchors(np.searchsorted(part.offsets, at, "right") - 1, first, last, hashes[at], stretch)

    def send(part: Slice, some: Anchors) -> dict[str, np.ndarray]:
        # The bytes of each stretch, padded to the longest one that there can be.
        at = some.first[:, None] + np.arange(2 * length - ANCHOR)
        padded = np.append(part.data, np.zeros(2 * length, np.uint8))[at]
        padded[at >= (some.last + length)[:, None]] = 0
        return {"key": some.key, "owner": some.owner, "bytes": padded.view(f"V{padded.shape[1]}")[:, 0],
                "starts": (some.first - part.offsets[some.owner]).astype(np.int32), "sizes": (some.last - some.first + 1).astype(np.uint8)}

    def compare(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, tags = dealt(table)
        start, size = joined(table["starts"], "i4"), joined(table["sizes"], "u1").astype(np.int64)
        stretch = np.repeat(np.arange(len(ids)), size)
        inner = np.arange(len(stretch)) - np.repeat(np.cumsum(size) - size, size)
        at = stretch * (2 * length - ANCHOR) + inner
        order, group = equal_suffixes(joined(table["bytes"], "u1"), at, length)
        owner = ids[stretch[order]]
        least = np.minimum.reduceat(owner, groups(group)[:-1]) if len(owner) else owner
        again = np.zeros(len(at), bool)
        again[order] = owner > least[group - 1] if len(owner) else False
        # Neighbouring windows of a stretch make one run.
        found = np.flatnonzero(again)
        runs = groups(stretch[found], found - np.arange(len(found)))
        heads = found[runs[:-1]]
        pairs = np.stack([start[stretch[heads]] + inner[heads], np.diff(runs)], 1).astype("i4").view("i8")[:, 0]
        return ids[stretch[heads]], tags[stretch[heads]], pairs

    def cut(part: Slice, first: np.ndarray, last: np.ndarray, runs: pa.Array) -> list[pa.Array]:
        more = run_spans(runs, part.offsets, length)
        gone = marked(len(part.data), np.concatenate([first, more[0]]), np.concatenate([last, more[1]]))
        removed, spans, kept = [], [], []
        for a, b in zip(part.offsets[:-1], part.offsets[1:]):
            mask = gone[a:b]
            removed.append(int(mask.sum()))
            spans.append(int((mask[1:] & ~mask[:-1]).sum() + mask[:1].sum()) if removed[-1] else 0)
            kept.append(part.data[a:b][~mask].tobytes() if removed[-1] else part.data[a:b].tobytes())
        return [pa.array(np.diff(part.offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]

    return find_repeats(docs, doc_id, text, anchors, length, send, "bytes binary, starts binary, sizes binary", compare, cut,
                        "n_bytes long, n_removed long, n_spans long, kept binary", [])


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many bytes of every document repeat earlier ones, and the digest of what remains."""
    done = remove_strings(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
