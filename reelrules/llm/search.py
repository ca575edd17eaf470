"""Ranked lexical search: the best documents for each query, by norm buckets.

A document is a vector of impacts, one for each query term that it holds. Vectors are ordered by length and cut
into buckets. By the Cauchy-Schwarz inequality a bucket whose longest vector, times the length of the query, is
below the query's current k-th best score holds no better document and is skipped whole. In the buckets that
remain, the products of the heaviest coordinates plus the same bound for all others rule out most vectors; the
survivors are scored exactly, in integers.

Documents are read once for a block of queries; each task keeps only its best ``top`` of each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from reelrules.llm.staging import written
from reelrules.llm.tally import HashIndex, numbers
from reelrules.llm.text import id_and_text, slices, words

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN = np.ones(256, bool)
BETWEEN[0x80:] = BETWEEN[0x30:0x3A] = BETWEEN[0x41:0x5B] = BETWEEN[0x61:0x7B] = False

LENGTH_SHARE = 25
DAMPING = 12
SCALE = 1_000_000_000
BUCKET = 64
# How many of a query's heaviest terms are looked at before the bound for the others.
FOCUS = 8
BLOCK = 50_000
MISSING = 2**63 - 1


@dataclass
class Query:
    """Distinct terms, heaviest first, with how often the query holds each, times its weight."""

    terms: np.ndarray
    factors: np.ndarray
    weights: np.ndarray
    norm: float
    rest: float


def query_terms(texts: list[str | None]) -> list[np.ndarray]:
    """The hashes of each text's terms, in order."""
    data = [(x or "").encode("utf-8", "replace") for x in texts]
    offsets = np.cumsum([0, *map(len, data)])
    found = words(np.frombuffer(b"".join(data), np.uint8), offsets, lower=True, between=BETWEEN)
    return [found.hashes[a:b] for a, b in zip(found.first[:-1], found.first[1:])]


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (terms with repeats), ``terms`` (places in the vocabulary) and ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, size = HashIndex(shared.value), max(1, len(shared.value))
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                found = words(part.data, part.offsets, lower=True, between=BETWEEN)
                place = index(found.hashes)
                owner = np.repeat(np.arange(len(part)), np.diff(found.first))
                known = place >= 0
                pairs, counts = np.unique(owner[known] * size + place[known], return_counts=True)
                cuts = pa.array(np.searchsorted(pairs // size, np.arange(len(part) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part.rows], pa.array(np.diff(found.first), pa.int64()),
                     pa.ListArray.from_arrays(cuts, pa.array(pairs % size, pa.int32())),
                     pa.ListArray.from_arrays(cuts, pa.array(counts, pa.int32()))],
                    ["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


def prepare(items: list[np.ndarray], vocabulary: np.ndarray, weights: np.ndarray) -> list[Query]:
    """Queries as sparse vectors. Documents' impacts and queries' counts each take the root of a term's weight."""
    out = []
    for item in items:
        terms, counts = np.unique(np.searchsorted(vocabulary, item), return_counts=True)
        order = np.argsort(-counts * weights[terms], kind="stable")
        terms, counts = terms[order], counts[order]
        keep = weights[terms] > 0
        terms, counts = terms[keep], counts[keep]
        squares = counts.astype(float)**2 * weights[terms]
        out.append(Query(terms, counts * weights[terms], weights[terms], math.sqrt(squares.sum()), math.sqrt(squares[FOCUS:].sum())))
    return out


class Best:
    """The best documents so far of one query."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def floor(self) -> int:
        """A document needs at least this score to enter."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        keep = scores >= self.floor
        scores, ids = np.append(self.scores, scores[keep]), np.append(self.ids, ids[keep])
        order = np.lexsort((ids, -scores))[:self.top]
        self.scores, self.ids = scores[order], ids[order]


class Vectors:
    """Some documents' impact vectors, longest first."""

    def __init__(self, ids: np.ndarray, cuts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, weights: np.ndarray):
        owner = np.repeat(np.arange(len(ids)), np.diff(cuts))
        squares = np.bincount(owner, weights[terms] * impacts.astype(float)**2, len(ids))
        order = np.argsort(-squares, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids, self.squares = ids[order], squares[order]
        by_term = np.lexsort((place[owner], terms))
        self.owner, self.impacts = place[owner][by_term], impacts[by_term]
        self.first = np.searchsorted(terms[by_term], np.arange(len(weights) + 1))
        # The longest vector of each bucket comes first in it.
        self.lengths = np.sqrt(self.squares[::BUCKET])

    def search(self, query: Query, best: Best) -> None:
        start = 0
        while start < len(self.ids):
            # Buckets are taken in doubling runs, so that the first ones raise the floor for the others.
            reach = np.searchsorted(-self.lengths, -(best.floor * (1 - 1e-9)) / max(query.norm, 1e-9), "right") * BUCKET
            stop = min(int(reach), len(self.ids), max(2 * start, 8 * BUCKET))
            if stop <= start:
                return
            self._score(query, best, start, stop)
            start = stop

    def _score(self, query: Query, best: Best, start: int, stop: int) -> None:
        exact, seen = np.zeros(stop - start, np.int64), np.zeros(stop - start)
        alive = None
        for i, (term, factor, weight) in enumerate(zip(query.terms, query.factors, query.weights)):
            if i == FOCUS:
                others = np.sqrt(np.maximum(self.squares[start:stop] - seen, 0)) * query.rest
                alive = (exact + others) * (1 + 1e-9) + 1 >= best.floor
                if not alive.any():
                    return
            a, b = self.first[term], self.first[term + 1]
            a, b = a + np.searchsorted(self.owner[a:b], (start, stop))
            here, impacts = self.owner[a:b] - start, self.impacts[a:b]
            exact[here] += factor * impacts
            if i < FOCUS:
                seen[here] += weight * impacts.astype(float)**2
        found = np.flatnonzero(exact >= best.floor if alive is None else alive & (exact >= best.floor))
        best.add(exact[found], self.ids[start + found])


def search_block(rows: DataFrame, texts: list[str | None], top: int) -> DataFrame:
    """``item`` (place in ``texts``), ``doc_id``, ``score``: each task's best documents for each query."""
    items = query_terms(texts)
    vocabulary = np.unique(np.concatenate(items)) if items else np.zeros(0, np.uint64)
    vectors = written(term_vectors(rows, vocabulary), "term-vectors")
    n, total = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in zip(numbers(held, "term").tolist(), numbers(held, "count").tolist()):
        weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
    shared = rows.sparkSession.sparkContext.broadcast((prepare(items, vocabulary, weights), weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = [Best(top) for _ in queries]
        for batch in batches:
            ids = batch.column("doc_id").fill_null(MISSING).to_numpy()
            terms, counts = batch.column("terms"), batch.column("counts")
            cuts = terms.offsets.to_numpy().astype(np.int64)
            length = 100 - LENGTH_SHARE + LENGTH_SHARE * batch.column("n").to_numpy() * n // total
            counts = counts.flatten().to_numpy().astype(np.int64)
            impacts = SCALE * counts // (1000 * counts + DAMPING * np.repeat(length, np.diff(cuts)))
            part = Vectors(ids, cuts - cuts[0], terms.flatten().to_numpy(), impacts, weights)
            for query, found in zip(queries, best):
                part.search(query, found)
        item = np.repeat(np.arange(len(best)), [len(x.ids) for x in best])
        ids, scores = (np.concatenate([getattr(x, y) for x in best] or [np.zeros(0, np.int64)]) for y in ("ids", "scores"))
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(ids, mask=ids == MISSING), pa.array(scores)],
                                         ["item", "doc_id", "score"])

    return vectors.where("size(terms) > 0").mapInArrow(run, "item int, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", query: str = "text", top: int = 20) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each query.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores go by ascending id, null ids
    last. Every row of ``queries`` is one query, repeated ids included; null texts and texts without terms
    find nothing. Repeated rows of ``docs`` are documents of their own. Ids of documents must be integers.
    Queries are taken in blocks of ``BLOCK``, each with one scan of the documents, so the terms that tasks
    look for stay bounded.
    """
    spark = docs.sparkSession
    rows = id_and_text(docs, doc_id, text).withColumn("doc_id", F.col("doc_id").cast("long"))
    asked = queries.select(queries[item_id].alias("item_id"), queries[query].alias("text"))
    out, block = None, []

    def ranked(block: list) -> DataFrame:
        found = written(search_block(rows, [x["text"] for x in block], top), "search")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(i, x["item_id"]) for i, x in enumerate(block)], f"item int, item_id {asked.schema['item_id'].dataType.simpleString()}")
        return found.join(names, "item").select("item_id", "rank", "doc_id", "score")

    for row in asked.toLocalIterator():
        block.append(row)
        if len(block) == BLOCK:
            out = ranked(block) if out is None else out.union(ranked(block))
            block = []
    return ranked(block) if out is None else out.union(ranked(block)) if block else out


def search_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty documents that answer each benchmark item best."""
    return search(*(spark.read.parquet(f"{source_dir}/{x}.parquet") for x in ("documents", "benchmark")))
