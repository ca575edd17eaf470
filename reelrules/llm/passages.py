"""Removing passages of words that an earlier document holds, by difference-cover anchors.

Of the word positions of a document, those whose remainder by 7 is 0, 1 or 3 begin an anchor of 7 words.
Every difference of remainders occurs among these, so two equal windows of 13 words always share an anchor at
the same distance from their starts, wherever the windows begin; from there the match is extended.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from reelrules.llm.repeats import Anchors, dealt, find_repeats, groups, joined, marked, run_spans
from reelrules.llm.text import Slice, Spans, mix, words

PERIOD = 7
_SECOND = np.uint64(0xD1B54A32D192ED03)
COVER = np.isin(np.arange(PERIOD), (0, 1, 3))


def remove_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 13,
                    carry: tuple[str, ...] = (), layout: bool = False) -> DataFrame:
    """Each document without the words in windows of ``length`` that a document of smaller id holds too.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``: the remaining words, joined by one space.
    With ``layout``, remaining passages keep the white space within them, and texts that lose nothing stay as
    they are. Columns named in ``carry`` come along. Windows are judged on the input. Null and empty texts have no words. Rows with equal ids don't cover each
    other; null ids come last. ``length`` must be at least 13.
    """
    if length < 2 * PERIOD - 1:
        raise ValueError("length must be at least 13")
    size = length - PERIOD + 1

    def anchors(part: Slice) -> Anchors:
        found = words(part.data, part.offsets)
        counts = np.diff(found.first)
        owner = np.repeat(np.arange(len(part)), counts)
        begin, end = found.first[owner], found.first[owner + 1]
        at = np.arange(len(owner))
        keep = COVER[(at - begin) % PERIOD] & (at + size <= end) & (end - begin >= length)
        at, owner, begin, end = at[keep], owner[keep], begin[keep], end[keep]
        first, last = np.maximum(begin, at - PERIOD + 1), np.minimum(at, end - length)
        spans = Spans(found.hashes)
        stretch = spans(first, last + length) ^ ((at - first) * 16 + last - first).astype(np.uint64) << np.uint64(40)
        return Anchors(owner, first, last, spans(at, at + size), stretch)

    def send(part: Slice, some: Anchors) -> dict[str, np.ndarray]:
        found = words(part.data, part.offsets)
        at = np.flatnonzero(marked(len(found.hashes), some.first, some.last + 1))
        owner = np.searchsorted(found.first, at, "right") - 1
        key = Spans(found.hashes)(at, at + length)
        # A second hash, over other codes, tells windows apart that share the first.
        check = Spans(mix(found.hashes ^ _SECOND))(at, at + length)
        return {"key": key, "owner": owner, "windows": key, "checks": check, "starts": (at - found.first[owner]).astype(np.int32)}

    def compare(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, tags = dealt(table)
        key, check, start = joined(table["windows"], "u8"), joined(table["checks"], "u8"), joined(table["starts"], "i4")
        order = np.lexsort((ids, check, key))
        runs = groups(key[order], check[order])
        again = order[ids[order] > np.repeat(ids[order[runs[:-1]]], np.diff(runs))]
        pairs = np.stack([start[again], np.ones(len(again), np.int32)], 1).astype("i4").view("i8")[:, 0]
        return ids[again], tags[again], pairs

    def cut(part: Slice, first: np.ndarray, last: np.ndarray, runs: pa.Array) -> list[pa.Array]:
        found = words(part.data, part.offsets)
        more = run_spans(runs, found.first, length)
        gone = marked(len(found.hashes), np.concatenate([first, more[0]]), np.concatenate([last, more[1]]))
        kept = []
        data = part.data.tobytes()
        for a, b in zip(found.first[:-1], found.first[1:]):
            left = np.flatnonzero(~gone[a:b]) + a
            first, last = left, left
            if layout and len(left):
                breaks = np.diff(left) > 1
                first, last = left[np.append(True, breaks)], left[np.append(breaks, True)]
            kept.append(b" ".join([data[x:y] for x, y in zip(found.starts[first].tolist(), found.ends[last].tolist())]).decode("utf-8", "replace"))
        if layout:
            kept = [part.text(i).decode("utf-8", "replace") if not gone[a:b].any() else x
                    for i, (x, a, b) in enumerate(zip(kept, found.first[:-1], found.first[1:]))]
        removed = np.append(0, np.cumsum(gone))[found.first]
        return [pa.array(np.diff(found.first), pa.int64()), pa.array(np.diff(removed), pa.int64()), pa.array(kept, pa.string())]

    return find_repeats(docs, doc_id, text, anchors, length, send, "windows binary, checks binary, starts binary", compare, cut,
                        "n_words long, n_removed long, kept_text string", list(carry))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and the digest of what remains."""
    done = remove_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
