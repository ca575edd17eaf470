"""A quality classifier: random-indexing word vectors and a small network.

Every token has a fixed sparse random vector, given by its hash. A token's context vector sums the random
vectors of its neighbours over a sample of texts. A document is the mean of its tokens' vectors, and a
two-layer network turns it into a probability, whose temperature is set on rows the network didn't see.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelrules.llm.labels import held_out, labelled_sample
from reelrules.llm.text import byte_codes, id_and_text, slices, span_hashes

SIZE = 24
VOCABULARY = 1 << 14

# A token is a run of bytes of one kind: space, lower case and beyond ASCII, upper case, digit, other.
_KIND = np.full(256, 4, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[97:123] = _KIND[128:] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3

_random = np.random.RandomState(11)
# Index vectors: a few entries of +1 and -1 for each hashed token.
INDEX = _random.choice(np.array([-1, 0, 1], np.float32), (VOCABULARY, SIZE), p=[0.1, 0.8, 0.1])


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed token numbers of some texts and the position at which each text's tokens start."""
    kind = _KIND[data]
    starts = np.flatnonzero(np.isin(np.arange(len(data)), offsets) | (np.diff(kind, prepend=9) != 0))
    ends = np.append(starts[1:], len(data))
    real = kind[starts] != 0
    starts, ends = starts[real], ends[real]
    hashes = span_hashes(byte_codes(data), starts, ends)
    return (hashes >> np.uint64(50)).astype(np.int64), np.searchsorted(starts, offsets)


def context_sums(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each token's sum of the index vectors of the tokens on either side of it."""
    ids, first = tokens(data, offsets)
    inner = np.ones(max(0, len(ids) - 1), bool)
    inner[first[(first > 0) & (first < len(ids))] - 1] = False
    left, right = ids[:-1][inner], ids[1:][inner]
    pairs, counts = np.unique(np.concatenate([left * VOCABULARY + right, right * VOCABULARY + left]), return_counts=True)
    sums = np.zeros((VOCABULARY, SIZE), np.float32)
    np.add.at(sums, pairs // VOCABULARY, INDEX[pairs % VOCABULARY] * counts[:, None].astype(np.float32))
    return sums


def pooled(data: np.ndarray, offsets: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The mean token vector of each text, its length, and how much its tokens repeat; zeros if it has none."""
    ids, first = tokens(data, offsets)
    out = np.zeros((len(first) - 1, vectors.shape[1] + 2), np.float32)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        counts = np.diff(first)[some]
        out[some, :-2] = np.add.reduceat(vectors[ids], first[some]) / counts[:, None]
        same = np.append(False, ids[1:] == ids[:-1]).astype(np.float32)
        out[some, -2] = np.add.reduceat(same, first[some]) / counts
        out[some, -1] = np.log1p(counts) / 10
    return out


@dataclass
class Network:
    """Two layers over standardised inputs, and the temperature of its output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return (np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2)[:, 0]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60) -> Network:
    """Fit by Adam on four fifths of the rows, then set the temperature on the others."""
    random = np.random.RandomState(5)
    order = random.permutation(len(x))
    x, y = x[order].astype(np.float64), y[order].astype(np.float64)
    cut = max(1, len(x) * 4 // 5)
    weights = [random.randn(x.shape[1], hidden) * (2 / x.shape[1]) ** 0.5, np.zeros(hidden),
               random.randn(hidden, 1) * 0.1, np.zeros(1)]
    net = Network(x[:cut].mean(0), x[:cut].std(0) + 1e-3, weights)
    moments, step = [(np.zeros_like(w), np.zeros_like(w)) for w in weights], 0
    inputs = (x[:cut] - net.mean) / net.scale
    for epoch in range(epochs):
        for rows in np.array_split(random.permutation(cut), max(1, cut // 128)):
            a, t = inputs[rows], y[rows]
            h = np.maximum(a @ weights[0] + weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(h @ weights[2] + weights[3], -30, 30))) - t[:, None]) / len(rows)
            back = (error @ weights[2].T) * (h > 0)
            step += 1
            for w, (m, v), g in zip(weights, moments, (a.T @ back, back.sum(0), h.T @ error, error.sum(0))):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    rest, truth = (x[cut:], y[cut:]) if cut < len(x) else (x, y)
    logits = net.logits(rest)

    def loss(t: float) -> float:
        return float(np.mean(np.logaddexp(0, logits / t) - truth * logits / t))

    net.temperature = min(np.geomspace(0.5, 8, 40), key=loss)
    return net


def fit(sample: DataFrame) -> tuple[np.ndarray, Network] | None:
    """Word vectors and network from ``text`` and ``label`` rows; None without both labels.

    The vectors are summed and the texts pooled by Spark. The driver gets eight partial sums of a fixed
    size and one short vector a sampled row.
    """
    sample = sample.select("text", "label").repartition(8).persist()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((VOCABULARY, SIZE), np.float32)
        for batch in batches:
            for part in slices(batch, "text"):
                total += context_sums(part.data, part.offsets)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    total = np.zeros((VOCABULARY, SIZE), np.float32)
    for row in sample.mapInArrow(sums, "sums binary").toLocalIterator():
        total += np.frombuffer(row["sums"], np.float32).reshape(total.shape)
    contexts = total / (np.linalg.norm(total, axis=1, keepdims=True) + 1e-6)
    vectors = np.hstack([INDEX, contexts]).astype(np.float32)
    shared = sample.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                x = pooled(part.data, part.offsets, shared.value)
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()), batch.column("label")[part.rows]], ["x", "y"])

    rows = sample.mapInArrow(pool, "x binary, y int").collect()
    sample.unpersist()
    if len({row["y"] for row in rows}) < 2:
        return None
    rows = sorted(rows, key=lambda row: bytes(row["x"]))  # the order of arrival doesn't matter
    return vectors, train(np.array([np.frombuffer(row["x"], np.float32) for row in rows]), np.array([row["y"] for row in rows]))


def score(docs: DataFrame, model: tuple[np.ndarray, Network] | None, doc_id: str = "doc_id", text: str = "text",
          *more: Column) -> DataFrame:
    """The probability of label 1 for every whole text: ``doc_id``, ``score``.

    Null and empty texts get the score of a text without tokens. Without a model every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))
    rows = id_and_text(docs, doc_id, text, *more)
    kept = [x for x in rows.columns if x != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.loads(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                found = model[1].scores(pooled(part.data, part.offsets, model[0])) if model else np.full(len(part), 0.5)
                yield pa.RecordBatch.from_arrays([*(batch.column(x)[part.rows] for x in kept), pa.array(found, pa.float64())], [*kept, "score"])

    fields = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in rows.schema if x.name != "text")
    return rows.mapInArrow(run, f"{fields}, score double")


def document_quality(spark: SparkSession, source_dir: str, sample_rows: int = 8000, threshold: float = 0.3) -> DataFrame:
    """The quality score of every document, learned from up to ``sample_rows`` labelled ones."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = fit(labelled_sample(docs, spark.read.parquet(f"{source_dir}/labels.parquet"), "quality", sample_rows))
    return score(docs, model, "doc_id", "text", held_out().alias("held_out")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
