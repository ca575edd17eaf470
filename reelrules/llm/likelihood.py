"""How likely each text is, by prediction by partial matching over bytes, beside a plain word model.

The trie holds, for every context of up to three bytes in the training texts, how often each byte followed. A
byte is predicted from the longest context; where it never followed there, the model escapes to the next shorter
one, with a probability that grows with the number of different bytes seen (as many escapes as different
bytes), and leaves out the bytes that the longer context would have predicted.

Counts cover all training texts. What depends on contexts of two bytes at most is bounded by the number of such
contexts and sent to every task. Four-byte strings, and words, are not: their most frequent ones are sent, the
others are joined, so every byte and word of a text is scored by the whole training corpus at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from reelrules.llm.staging import written
from reelrules.llm.tally import ROWS, HashIndex, Tally, most_frequent, numbers
from reelrules.llm.text import Slice, slices, words

# A byte that UTF-8 never uses: it stands before a text and ends it.
EDGE = 0xFF
ORDER = 3
# Rows of the tables of frequent words and strings that are sent to every task.
HEAD = 1_000_000
END = np.zeros(1, np.uint64)
PIECE = 1 << 20
TEXT, WORD, STRING = 0, 1, 2


def strings(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of each text, and its end, with the three bytes before; and where each text's begin."""
    begins = part.offsets[:-1] + (ORDER + 1) * np.arange(len(part))
    data = np.full(len(part.data) + (ORDER + 1) * len(part), EDGE, np.uint8)
    for at, a, b in zip((begins + ORDER).tolist(), part.offsets[:-1].tolist(), part.offsets[1:].tolist()):
        data[at:at + b - a] = part.data[a:b]
    found = np.ndarray((max(0, len(data) - ORDER),), ">u4", data, strides=(1,)).astype(np.uint32)
    # Without the strings that end before a text's first byte.
    keep = np.ones(len(found) + ORDER, bool)
    for i in range(1, ORDER + 1):
        keep[begins[1:] - i] = False
    return found[keep[:len(found)]], part.offsets[:-1] + np.arange(len(part))


def tokens(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's words and its end, and where each text's begin."""
    found = words(part.data, part.offsets, lower=True)
    return np.insert(found.hashes, found.first[1:], END), found.first[:-1] + np.arange(len(part))


def count_all(rows: DataFrame) -> DataFrame:
    """``kind``, ``key`` and ``n``: how often each word and each four-byte string occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = {WORD: Tally(), STRING: Tally(8_000_000)}

        def out(kind: int, found: Iterator) -> Iterator[pa.RecordBatch]:
            for keys, counts in found:
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(counts)], ["kind", "key", "n"])

        for batch in batches:
            for part in slices(batch, "text", PIECE):
                tallies[WORD].add(tokens(part)[0])
                tallies[STRING].add(strings(part)[0])
                for kind, tally in tallies.items():
                    yield from out(kind, tally.full())
        for kind, tally in tallies.items():
            yield from out(kind, tally.rest())

    return rows.select("text").mapInArrow(run, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def log10(x: np.ndarray) -> np.ndarray:
    """The logarithm, 0 where there is nothing to take it of."""
    return np.log10(np.where(x > 0, x, 1))


class Trie:
    """Counts after contexts of up to two bytes, and totals of those of three."""

    def __init__(self, triples: pa.Table, contexts: pa.Table):
        # Each triple of bytes: a context of two and what followed.
        self.triples, self.followed = HashIndex(numbers(triples, "key")), numbers(triples, "n")
        self.contexts = HashIndex(numbers(contexts, "key"))
        keys = numbers(triples, "key")
        pairs = np.bincount(keys & 0xFFFF, self.followed, 1 << 16)
        singles = np.bincount(np.arange(1 << 16) & 0xFF, pairs, 256)
        self.counts = {1: pairs, 0: singles}
        # By order and context: all that followed, how many different bytes, and how often these followed the
        # context that is one byte shorter.
        seen = np.flatnonzero(pairs)
        self.totals = {
            3: tuple(np.append(numbers(contexts, x), 0) for x in ("total", "different", "shorter")),
            2: tuple(np.bincount(keys >> 8, x, 1 << 16) for x in (self.followed, np.ones(len(keys)), pairs[keys & 0xFFFF])),
            1: tuple(np.bincount(seen >> 8, x, 256) for x in (pairs[seen], np.ones(len(seen)), singles[seen & 0xFF])),
            0: (singles.sum(keepdims=True), np.count_nonzero(singles, keepdims=True), np.zeros(1)),
        }

    def score(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The log10 probability of the last byte of each string after the others; ``counts`` says how often it came."""
        out = np.zeros(len(keys))
        without, fewer = np.zeros(len(keys)), np.zeros(len(keys))
        todo, now = np.arange(len(keys)), counts
        for order in range(ORDER, -1, -1):
            some = keys[todo]
            context = self.contexts(some >> 8) if order == ORDER else (some >> 8) & ((1 << 8 * order) - 1)
            if order == 2:
                place = self.triples(some & 0xFFFFFF)
                now = np.where(place >= 0, np.append(self.followed, 0)[place], 0)
            elif order < 2:
                now = self.counts[order][some & ((1 << 8 * (order + 1)) - 1)]
            total, different, shorter = (x[context] for x in self.totals[order])
            left, kinds = total - without[todo], different - fewer[todo]
            out[todo] += np.where(now > 0, log10(now), log10(kinds)) - log10(left + kinds)
            known = different > 0
            without[todo[known]], fewer[todo[known]] = shorter[known], different[known]
            todo = todo[now == 0]
            if not len(todo):
                return out
        # Never seen at all: any of the bytes that are left.
        out[todo] -= log10(256 - fewer[todo])
        return out


def build_trie(counts: DataFrame) -> Trie:
    """The trie of counted strings; both tables have a row for each three bytes at most."""
    found = counts.where(F.col("kind") == STRING).select("key", "n")
    triples = written(found.groupBy(F.col("key").bitwiseAND(F.lit(0xFFFFFF)).alias("key")).agg(F.sum("n").alias("n")), "triples")
    shorter = found.join(triples.toDF("last", "shorter"), F.col("key").bitwiseAND(F.lit(0xFFFFFF)) == F.col("last"))
    contexts = shorter.groupBy(F.shiftright("key", 8).alias("key")).agg(
        F.sum("n").alias("total"), F.count("*").alias("different"), F.sum("shorter").alias("shorter"))
    return Trie(triples.toArrow(), contexts.toArrow())


def scored(rows: DataFrame, counts: DataFrame, held_out: int) -> DataFrame:
    """One row a text with what the frequent keys give, and rows for its other words and strings."""
    context = rows.sparkSession.sparkContext
    kinds = {kind: counts.where(F.col("kind") == kind) for kind in (WORD, STRING)}
    size, total = kinds[WORD].agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    head = {kind: most_frequent(found, HEAD) for kind, found in kinds.items()}
    shared = context.broadcast((build_trie(counts), {kind: (numbers(x, "key"), numbers(x, "n")) for kind, x in head.items()}))
    unit = np.log10(total + size + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, head = shared.value
        index = {kind: HashIndex(keys.view(np.uint64)) for kind, (keys, _) in head.items()}
        worth = {WORD: np.append(np.log10(head[WORD][1] + 1) - unit, 0), STRING: np.append(trie.score(*head[STRING]), 0)}
        row = TaskContext.get().partitionId() << 33
        empty = pa.nulls(ROWS, pa.int64())

        def others(kind: int, owner: np.ndarray, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
            order = np.lexsort((keys, owner))
            owner, keys = owner[order], keys[order].astype(np.uint64).view(np.int64)
            first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))[:len(keys)])
            counts = np.diff(np.append(first, len(keys)))
            for i in range(0, len(first), ROWS):
                at, n = first[i:i + ROWS], counts[i:i + ROWS]
                none = empty[:len(at)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), kind, np.int32)), pa.array(owner[at] + row), none, none, none,
                                                  none.cast(pa.float64()), none.cast(pa.float64()), pa.array(keys[at]), pa.array(n)], names)

        names = ["kind", "row", "doc_id", "n_tokens", "n_known", "base", "model", "key", "n"]
        for batch in batches:
            for part in slices(batch, "text", PIECE):
                sums, sizes = {}, {}
                for kind, (keys, begins) in ((WORD, tokens(part)), (STRING, strings(part))):
                    place = index[kind](keys)
                    sums[kind] = np.add.reduceat(worth[kind][place], begins)
                    sizes[kind] = np.diff(np.append(begins, len(keys)))
                    missing = np.flatnonzero(place < 0)
                    if kind == WORD:
                        known = np.add.reduceat((place >= 0).astype(np.int64), begins)
                    if len(missing):
                        yield from others(kind, np.searchsorted(begins, missing, "right") - 1, keys[missing])
                none = pa.nulls(len(part), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), TEXT, np.int32)), pa.array(np.arange(len(part)) + row), batch.column("doc_id")[part.rows],
                     pa.array(sizes[WORD]), pa.array(known), pa.array(sums[WORD]), pa.array(sums[STRING]), none, none], names)
                row += len(part)

    first = written(rows.mapInArrow(run, "kind int, row long, doc_id long, n_tokens long, n_known long, base double, model double, key long, n long"),
                    "text-scores")
    rest = first.where(F.col("kind") != TEXT).select("kind", "row", "key", "n")
    rest = rest.join(counts.select("kind", "key", F.col("n").alias("seen")), ["kind", "key"], "left")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, _ = shared.value
        for batch in batches:
            kind, key, n, seen = (batch.column(x).to_numpy() for x in ("kind", "key", "n", "seen"))
            word = kind == WORD
            base, model = np.zeros(len(n)), np.zeros(len(n))
            base[word] = n[word] * (np.log10(seen[word] + 1) - unit)
            model[~word] = n[~word] * trie.score(key[~word], seen[~word])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.where(word & (seen > 0), n, 0)), pa.array(base), pa.array(model)],
                                             ["row", "more_known", "more_base", "more_model"])

    rest = rest.select("kind", "row", "key", "n", F.coalesce("seen", F.lit(0)).alias("seen"))
    rest = rest.mapInArrow(finish, "row long, more_known long, more_base double, more_model double")
    rest = rest.groupBy("row").agg(*(F.sum(x).alias(x) for x in ("more_known", "more_base", "more_model")))
    both = first.where(F.col("kind") == TEXT).join(rest, "row", "left")
    add = {x: (F.col(y) + F.coalesce(z, F.lit(0))).alias(x) for x, y, z in (
        ("n_known", "n_known", "more_known"), ("base_score", "base", "more_base"), ("score", "model", "more_model"))}
    return both.select("doc_id", (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == held_out).alias("held_out"),
                       "n_tokens", add["n_known"], F.lit(total).cast("long").alias("train_tokens"), add["base_score"], add["score"])


def text_likelihood(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", held_out: int = 2) -> DataFrame:
    """Score every text by what the others teach.

    Nothing is learned from texts whose id's CRC-32 leaves ``held_out`` when divided by 7. Returns ``doc_id``,
    ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (log10, each token by its count plus one) and ``score`` (log10 probability of the text's bytes
    and its end). Null and empty texts consist of their end. Repeated rows count and are scored each time; a
    null id counts as an empty one. Ids must be integers.
    """
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    train = rows.where(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 != held_out)
    return scored(rows, written(count_all(train), "text-counts"), held_out)


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probabilities of every document."""
    return text_likelihood(spark.read.parquet(f"{source_dir}/documents.parquet"))
