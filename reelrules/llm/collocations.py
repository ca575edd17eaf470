"""Phrases whose words stand together more often than apart, mined shard by shard.

A phrase that ``least`` places of the corpus hold is held by at least ``least / SHARDS`` places of one shard. So:

1. each shard is mined completely at that lower support, level by level: a phrase is only counted where the
   phrases one word shorter inside it are frequent in the shard. Counts go by hash.
2. phrases that are frequent in some shard are candidates. All of them are counted over the whole corpus, by
   their words, so neither a lowered support nor a hash decides what is reported.

A shard is a share of the tasks, not one task: Spark adds up its counts over as many tasks as there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from reelrules.llm.staging import written
from reelrules.llm.tally import BitSet, Tally
from reelrules.llm.text import LOWER_ASCII, Slice, Spans, Words, mix, slices, words

SHARDS = 4
# Bytes of text that a task looks at at once, and phrases that it spells out at once.
PIECE = 2 << 20
SPELLED = 1 << 15
_SHARD_CODES = np.random.RandomState(11).randint(1, 2**63, SHARDS).astype(np.uint64)

# Phrases end at punctuation and line breaks.
BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
BETWEEN = BREAK.copy()
BETWEEN[[0x20, 0x09]] = True


class Phrases:
    """The phrases of some texts: where they start, and their hashes by language."""

    def __init__(self, part: Slice, languages: np.ndarray):
        self.found: Words = words(part.data, part.offsets, lower=True, between=BETWEEN)
        self.owner = np.repeat(np.arange(len(part)), np.diff(self.found.first))
        self.piece = np.cumsum(BREAK[part.data], dtype=np.int32)[self.found.starts] + self.owner
        self.spans, self.languages = Spans(self.found.hashes), languages

    def starts(self, size: int, shorter: np.ndarray | None) -> np.ndarray:
        """First words of the phrases of ``size`` words; ``shorter`` marks words that start a useful shorter one."""
        n = len(self.piece) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64)
        inside = self.piece[:n] == self.piece[size - 1:]
        if shorter is not None:
            inside &= shorter[:n] & shorter[1:n + 1]
        return np.flatnonzero(inside)

    def hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        return mix(self.spans(at, at + size) ^ self.languages[self.owner[at]])

    def marked(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(self.piece) + 1, bool)
        out[at] = True
        return out


def in_shard(hashes: np.ndarray, shard: int) -> np.ndarray:
    return mix(hashes ^ _SHARD_CODES[shard])


def joined_words(data: np.ndarray, found: Words, at: np.ndarray, size: int) -> pa.Array:
    """The phrases of ``size`` words from ``at``, joined by one space."""
    data = np.append(data, np.uint8(0x20))
    each = (at[:, None] + np.arange(size)).ravel()
    lengths = found.ends[each] - found.starts[each]
    ends = np.cumsum(lengths + 1)
    place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths - 1, lengths + 1) + np.repeat(found.starts[each], lengths + 1)
    place[ends - 1] = len(data) - 1
    keep = np.ones(len(place), bool)
    keep[ends[size - 1::size] - 1] = False
    offsets = np.append(0, ends[size - 1::size] - np.arange(1, len(at) + 1)).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER_ASCII[data[place[keep]]])])


def local_phrases(rows: DataFrame, longest: int, least: int) -> list[BitSet]:
    """For each length, the phrases that reach the lowered support in some shard."""
    support, levels = -(-least // SHARDS), []
    for size in range(1, longest + 1):
        known = rows.sparkSession.sparkContext.broadcast(levels[-1] if levels else None)

        def count(batches: Iterator[pa.RecordBatch], size=size, known=known) -> Iterator[pa.RecordBatch]:
            shard, tally = TaskContext.get().partitionId() % SHARDS, Tally()
            for batch in batches:
                seeds = batch.column("seed").to_numpy().view(np.uint64)
                for part in slices(batch, "text", PIECE):
                    phrases, shorter = Phrases(part, seeds[part.rows]), None
                    if size > 1:
                        at = phrases.starts(size - 1, None)
                        shorter = phrases.marked(at[known.value(in_shard(phrases.hashes(at, size - 1), shard))])
                    tally.add(in_shard(phrases.hashes(phrases.starts(size, shorter), size), shard))
                    for found in tally.full():
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["key", "n"])
            for found in tally.rest():
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["key", "n"])

        counts = rows.select("seed", "text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        levels.append(BitSet(written(counts.where(F.col("n") >= support).select("key"), "local-phrases")))
    return levels


def count_phrases(docs: DataFrame, text: str, lang: str, longest: int, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``f`` of all phrases found ``least`` times; size 0 counts all words."""
    language = F.coalesce(docs[lang], F.lit("und"))
    rows = docs.select(language.alias("lang"), F.xxhash64(language).alias("seed"), F.coalesce(docs[text], F.lit("")).alias("text"))
    known = docs.sparkSession.sparkContext.broadcast(local_phrases(rows, longest, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch.column("seed").to_numpy().view(np.uint64)
            for part in slices(batch, "text", PIECE):
                langs = batch.column("lang")[part.rows]
                phrases, shorter = Phrases(part, seeds[part.rows]), None
                yield pa.RecordBatch.from_arrays(
                    [langs, pa.array([""] * len(part)), pa.array(np.zeros(len(part), np.int32)), pa.array(np.diff(phrases.found.first), pa.int64())],
                    ["lang", "phrase", "size", "f"])
                for size, level in enumerate(known.value, 1):
                    at = phrases.starts(size, shorter)
                    hashes = phrases.hashes(at, size)
                    frequent = np.zeros(len(at), bool)
                    for shard in range(SHARDS):
                        rest = np.flatnonzero(~frequent)
                        frequent[rest] = level(in_shard(hashes[rest], shard))
                    at = at[frequent]
                    shorter = phrases.marked(at)
                    _, first, counts = np.unique(hashes[frequent], return_index=True, return_counts=True)
                    for i in range(0, len(first), SPELLED):
                        some = at[first[i:i + SPELLED]]
                        yield pa.RecordBatch.from_arrays(
                            [langs.take(pa.array(phrases.owner[some])), joined_words(part.data, phrases.found, some, size),
                             pa.array(np.full(len(some), size, np.int32)), pa.array(counts[i:i + SPELLED], pa.int64())],
                            ["lang", "phrase", "size", "f"])

    found = rows.mapInArrow(count, "lang string, phrase string, size int, f long")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("size") == 0))


def part_of(words: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, least: int = 10,
                 share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language that stand together most, of 2 to ``longest`` words.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of its two parts),
    ``n`` (all words of the language) and ``score`` = 1000000 a a / (l r), rounded down, for the cut that gives
    the lowest. A phrase inside a longer one that makes up ``share`` percent of its occurrences is left out. A to
    Z are lower-cased; phrases do not cross punctuation or lines. A null language is ``und``; null and empty
    texts have no words. Repeated rows count each time. ``docs`` is read several times and must come in the same
    partitions each time, as a table of files does.
    """
    found = written(count_phrases(docs, text, lang, longest, least), "phrases")
    phrases = found.where("size > 1").withColumn("words", F.split("phrase", " "))
    counts = found.where("size > 0").select("lang", "phrase", "f")

    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part_of(F.col("words"), F.lit(1), F.col("k")).alias("first"),
                       part_of(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("last"))
    cuts = cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "last", "r"), ["lang", "last"])
    # Decimals keep the products exact beyond 64 bits.
    score = F.expr("(1000000 * cast(a as decimal(38, 0)) * cast(a as decimal(38, 0))) div (cast(l as decimal(38, 0)) * cast(r as decimal(38, 0)))")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where("size > 2").select("lang", F.col("f").alias("longer"), "words", "size", F.explode(F.expr("sequence(2, size - 1)")).alias("k"))
    inside = longer.select("lang", "longer", "words", "k", F.explode(F.expr("sequence(1, size - k + 1)")).alias("at"))
    inside = inside.groupBy("lang", part_of(F.col("words"), F.col("at"), F.col("k")).alias("phrase")).agg(F.max("longer").alias("longer"))
    kept = lowest.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = found.where("size = 0").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations(spark.read.parquet(f"{source_dir}/documents.parquet"))
