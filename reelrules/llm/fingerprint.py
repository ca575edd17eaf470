"""Quartile bucket digests of documents, and how alike two of them are.

A digest counts the byte triplets of a text in 256 hashed buckets and keeps, for each bucket, only in
which quartile of the text's own counts it falls, with the text's length on a logarithmic scale. Small
edits move few buckets across a quartile, so digests of similar texts differ little.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from reelrules.llm.text import id_and_text
from reelrules.session import new_run_dir

BUCKETS = 256
_TRIPLET = np.random.RandomState(7).randint(0, BUCKETS, (5, 256)).astype(np.uint8)
# Bucket differences between unrelated texts; at this many the likeness is 0.
UNLIKE = 1.0 * BUCKETS


def digests(texts: list[bytes]) -> np.ndarray:
    """One row a text: the length code, then the quartile codes of four buckets in each byte."""
    counts = np.zeros((len(texts), BUCKETS), np.int64)
    for row, text in zip(counts, texts):
        data = np.frombuffer(text, np.uint8)
        if len(data) > 2:
            a, b, c = data[:-2], data[1:-1], data[2:]
            row += np.bincount(_TRIPLET[0][a] ^ _TRIPLET[1][b] + _TRIPLET[2][c], minlength=BUCKETS)
    ranked = np.sort(counts, axis=1)
    codes = sum((counts > ranked[:, [BUCKETS * i // 4 - 1]]).astype(np.uint8) for i in (1, 2, 3))
    packed = codes[:, 0::4] | codes[:, 1::4] << 2 | codes[:, 2::4] << 4 | codes[:, 3::4] << 6
    sizes = np.array([len(x) for x in texts])
    scale = np.minimum(255, np.round(8 * np.log2(sizes + 1))).astype(np.uint8)
    return np.column_stack([scale, packed])


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From 0 (unrelated) to 1 (equal digests) for each pair of rows."""
    steps = sum(np.abs((a[:, 1:] >> s & 3).astype(np.int64) - (b[:, 1:] >> s & 3)).sum(1) for s in (0, 2, 4, 6))
    length = np.abs(a[:, 0].astype(np.int64) - b[:, 0])
    return 1 - np.minimum(1.0, (steps + length) / UNLIKE)


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by the beginning of the following one."""
    size = len(text) // 4
    return text[:len(text) - size] + following[:size]


SCHEMA = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compare(ids: pa.Array, texts: list[str], following: list[str]) -> list[pa.Array]:
    changed = [edited(x, y).encode() for x, y in zip(texts, following)]
    rows = digests([x.encode() for x in [*texts, following[-1]]]) if texts else np.zeros((1, 65), np.uint8)
    # In a run of rows, each following text is the next row's own.
    own, after = rows[:-1], rows[1:]
    other = digests(changed)
    return [ids, pa.array(map(len, texts), pa.int64()), pa.array([hashlib.sha256(x).hexdigest() for x in changed], pa.string()),
            pa.array([x.tobytes().hex() for x in own], pa.string()), pa.array([x.tobytes().hex() for x in other], pa.string()),
            pa.array(likeness(own, other)), pa.array(likeness(own, after))]


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The digest of every text, and how it compares with an edited text and with the next document's.

    The edited text has its last quarter replaced by the beginning of the next document in ascending id
    order (after the last comes the first). Null texts are empty; empty texts are alike. Rows with equal
    ids follow each other in the order of their texts. Documents are sorted over all partitions; only
    the first and the last one of each partition meet in a second, small step.
    """
    spark = docs.sparkSession
    rows = id_and_text(docs, doc_id, text)
    kind = rows.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(x.split()[0] for x in SCHEMA.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, last = TaskContext.get().partitionId(), None, None

        def out(columns: list, part=None, head=None, tail=None) -> pa.RecordBatch:
            n = len(columns[0])
            return pa.RecordBatch.from_arrays(
                [*columns, pa.array([part] * n, pa.int64()), pa.array([head] * n, pa.string()), pa.array([tail] * n, pa.string())],
                [*names, "part", "head", "tail"])

        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                ids, texts = batch.column("doc_id").slice(start, 1000), batch.column("text").slice(start, 1000).to_pylist()
                if last is not None:
                    ids, texts = pa.concat_arrays([last[0], ids]), [last[1], *texts]
                else:
                    first = texts[0]
                last = ids.slice(len(ids) - 1), texts[-1]
                if len(texts) > 1:
                    yield out(_compare(ids.slice(0, len(ids) - 1), texts[:-1], texts[1:]))
        if last is not None:
            empty = [last[0], *(pa.nulls(1, t) for t in (pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2))]
            yield out(empty, part, first, last[1])

    folder = new_run_dir(spark, "fingerprints")
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, {SCHEMA}, part long, head string, tail string").write.parquet(folder)
    done = spark.read.parquet(folder)
    ends = done.where("part is not null").select("doc_id", "part", "head", "tail")
    # One row a partition, without its texts.
    order = Window.orderBy("part")
    turns = ends.select("part", F.lead("part").over(order).alias("next"), F.min("part").over(Window.partitionBy()).alias("least"))
    turns = turns.select("part", F.coalesce("next", "least").alias("next"))
    pairs = ends.drop("head").join(turns, "part").join(ends.select(F.col("part").alias("next"), "head"), "next")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays(
                    _compare(row.column("doc_id"), row.column("tail").to_pylist(), row.column("head").to_pylist()), names)

    last = pairs.select("doc_id", "tail", "head").mapInArrow(join, f"doc_id {kind}, {SCHEMA}")
    return done.where("part is null").drop("part", "head", "tail").unionByName(last)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of all documents and their likeness to edited and neighbouring texts."""
    return fingerprints(spark.read.parquet(f"{source_dir}/documents.parquet"))
