"""Near-duplicate documents by b-bit MinHash.

Each document is the set of its word shingles. Of every minimum over the set, only the low eight bits are
kept in a packed signature; documents that share a band of minima become candidates, the signatures' equal
bytes (corrected for those equal by chance) rule out the unlike, and the full sets confirm each link.

Documents with equal sets are one node, and a band's documents are first compared with one of them only.
Pairs are looked at again just where a band still holds several components, so large groups of copies cost
one comparison a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from reelrules.llm.staging import components, written
from reelrules.llm.tally import BitSet
from reelrules.llm.text import SMALL_SLICE, Slice, frugal, id_and_text, mix, slices, span_hashes, window_hashes, words

# With three minima a band, a pair of similarity 0.8 shares none of 24 bands once in 30 million cases.
BANDS, ROWS = 24, 3
_SEEDS = np.random.RandomState(3).randint(1, 2**63, BANDS * ROWS).astype(np.uint64) | np.uint64(1)
# How far below the threshold an estimate may lie (over five standard deviations of 72 minima).
SLACK = 0.25


def shingle_sets(part: Slice, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    found = words(part.data, part.offsets, lower=True)
    at, hashes = window_hashes(found, size)
    first = np.searchsorted(at, found.first)
    short = np.flatnonzero((np.diff(found.first) > 0) & (np.diff(found.first) < size))
    whole = dict(zip(short.tolist(), span_hashes(found.hashes, found.first[short], found.first[short + 1])))
    return [np.array([whole[i]]) if i in whole else np.unique(hashes[first[i]:first[i + 1]]) for i in range(len(part))]


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The minimum of each hash function over each (not empty) set."""
    data = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat((data ^ seed) * seed, first) for seed in _SEEDS], 1)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``same`` (equal for equal sets), ``signature`` and ``bands``."""
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SMALL_SLICE):
                sets = shingle_sets(part, size)
                same = [np.array([x.sum(), mix(x).sum(), len(x)], np.uint64).tobytes() if len(x) else None for x in sets]
                packed, bands = [None] * len(sets), [None] * len(sets)
                some = [i for i, x in enumerate(sets) if len(x)]
                if some:
                    low = minima([sets[i] for i in some])
                    keys = mix(low.reshape(-1, BANDS, ROWS) * _SEEDS[:ROWS]).sum(2) + np.arange(BANDS, dtype=np.uint64)
                    for i, a, b in zip(some, mix(low).astype(np.uint8), mix(keys).view(np.int64)):
                        packed[i], bands[i] = a.tobytes(), b
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part.rows], pa.array(map(len, sets), pa.int64()), pa.array(same, pa.binary()),
                     pa.array(packed, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "same", "signature", "bands"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, same binary, signature binary, bands array<long>")


def estimates(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Similarity from packed signatures: the share of equal low bits, less those equal by chance."""
    left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (a, b))
    chance = 2.0**-8
    return ((left == right).mean(1) - chance) / (1 - chance)


def promising(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Those pairs (``a``, ``b``) whose signatures don't rule the threshold out."""
    packed = nodes.select("doc_id", "signature")
    joined = pairs.join(packed.toDF("a", "left"), "a").join(packed.toDF("b", "right"), "b")

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = estimates(batch.column("left").to_pylist(), batch.column("right").to_pylist()) >= threshold - SLACK
                yield batch.select(["a", "b"]).filter(pa.array(near))

    return joined.select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold.

    Texts stay where they are: each task makes the sets of those that a bit set of the paired ids names, and the
    few too many that it lets through meet no pair.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("a")).distinct().select(F.xxhash64("a").alias("key"))
    known = docs.sparkSession.sparkContext.broadcast(BitSet(wanted))

    @frugal
    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(known.value(batch.column("key").to_numpy().view(np.uint64))))
            for part in slices(batch, "text", SMALL_SLICE):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part.rows], pa.array([x.tobytes() for x in shingle_sets(part, size)], pa.binary())],
                    ["doc_id", "shingles"])

    @frugal
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                a, b = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                both = np.concatenate([a, b])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    keyed = docs.where("doc_id is not null").select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
    sets = written(keyed.mapInArrow(to_sets, "doc_id long, shingles binary"), "shingles")
    joined = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    return joined.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest linked id), ``kept`` (whether that is
    the document itself). Words are lower-cased from A to Z. Texts without words, and null ones, are linked
    with nothing. Ids must be integers; rows with a null id are kept, alone. Of rows that share an id, all
    get the component of the id.
    """
    rows = id_and_text(docs, doc_id, text).withColumn("doc_id", F.col("doc_id").cast("long"))
    found = written(signatures(rows, size), "signatures")
    classes = found.where("same is not null and doc_id is not null").groupBy("same").agg(F.min("doc_id").alias("first"))
    # One document for each distinct set; those with equal sets are linked to it.
    equal = found.join(classes, "same").where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    nodes = found.join(classes, (found["same"] == classes["same"]) & (found["doc_id"] == classes["first"]), "left_semi")
    bands = nodes.select(F.explode("bands").alias("band"), F.col("doc_id").alias("a"))
    hubs = bands.groupBy("band").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = written(bands.join(hubs, "band").select("band", "a", "b"), "bands")
    pairs = written(promising(shared.where("a != b").select("a", "b").distinct(), nodes, percent / 100), "pairs")
    links = written(confirmed(pairs, rows, size, percent), "links")
    labels = components(links)

    # Where a band still holds several components, one of its documents may link two of them.
    placed = shared.select("band", "a").join(labels.withColumnRenamed("id", "a"), "a", "left")
    placed = placed.withColumn("component", F.coalesce("component", "a"))
    several = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    placed = written(placed.join(several.select("band"), "band", "left_semi"), "bands")
    other = placed.toDF("b", "band", "component_b")
    across = placed.join(other, "band").where("component < component_b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    across = written(promising(across.distinct().join(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"),
                               nodes, percent / 100), "pairs")
    more = confirmed(across, rows, size, percent)
    labels = components(links.union(more).union(equal))
    out = found.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    out = out.withColumn("component_id", F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), size=3, percent=85)
