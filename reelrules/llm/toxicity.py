"""Toxic spans by a linear-chain conditional random field.

Only whole documents are labelled, so tokens are labelled first: a word is an offence where it occurs in a
toxic document and, over the labelled sample, turns up in toxic documents far more often than chance allows,
in many different surroundings. A two-state chain learns those labels from each word and its neighbours.
Its forward-backward marginals give the offending offsets; the largest one is the document's score.
"""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelrules.llm.labels import held_out, labelled_sample
from reelrules.llm.text import SMALL_SLICE, Words, frugal, id_and_text, mix, slices, words

# Words are letters, apostrophes and bytes beyond ASCII, so punctuation doesn't hide them.
BETWEEN = np.ones(256, bool)
BETWEEN[65:91] = BETWEEN[97:123] = BETWEEN[128:] = BETWEEN[39] = False
# Words of a chain. Chains overlap by MARGIN words on either side, of which only the inner ones count.
CHAIN, MARGIN = 32, 4


@dataclass
class Chain:
    """Weights of known words (by hash, sorted) as the token itself, the one before and the one after."""

    words: np.ndarray
    weights: np.ndarray  # one row a word: own, before, after
    bias: float
    moves: np.ndarray  # 2 x 2, from state to state

    def evidence(self, found: Words) -> np.ndarray:
        """The score of the toxic state of every token, before its neighbours' states count."""
        n = len(found.hashes)
        out = np.full(n, self.bias)
        if not n or not len(self.words):
            return out
        at = np.minimum(np.searchsorted(self.words, found.hashes), len(self.words) - 1)
        known = np.flatnonzero(self.words[at] == found.hashes)
        rows, text = self.weights[at[known]], np.searchsorted(found.first, known, "right")
        out[known] += rows[:, 0]
        for shift, column in ((1, 1), (-1, 2)):
            to = known + shift
            ok = (to >= 0) & (to < n)
            ok[ok] &= np.searchsorted(found.first, to[ok], "right") == text[ok]
            np.add.at(out, to[ok], rows[ok, column])
        return out


def marginals(evidence: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over rows of equal length: P(toxic) of each token, and expected moves."""
    n, size = evidence.shape
    emit = np.stack([np.ones_like(evidence), np.exp(np.clip(evidence, -30, 30))], 2)
    move = np.exp(moves)
    forward, backward = np.empty((n, size, 2)), np.ones((n, size, 2))
    state = emit[:, 0]
    forward[:, 0] = state / state.sum(1, keepdims=True)
    for i in range(1, size):
        state = forward[:, i - 1] @ move * emit[:, i]
        forward[:, i] = state / state.sum(1, keepdims=True)
    for i in range(size - 2, -1, -1):
        state = (backward[:, i + 1] * emit[:, i + 1]) @ move.T
        backward[:, i] = state / state.sum(1, keepdims=True)
    both = forward * backward
    both /= both.sum(2, keepdims=True)
    pair = forward[:, :-1, :, None] * move * (emit * backward)[:, 1:, None, :]
    pair /= pair.sum((2, 3), keepdims=True)
    return both[:, :, 1], pair.sum((0, 1))


def token_scores(model: Chain, found: Words) -> np.ndarray:
    """P(toxic) of every token. Stretches without any known word all have the same, which is found once."""
    evidence = model.evidence(found)
    out = np.full(len(evidence), marginals(np.full((1, CHAIN), model.bias), model.moves)[0][0, CHAIN // 2])
    centres = np.flatnonzero(evidence != model.bias)
    if len(centres):
        text = np.searchsorted(found.first, centres, "right")
        inner = CHAIN - 2 * MARGIN
        blocks = np.unique(np.stack([text, (centres - found.first[text - 1]) // inner]), axis=1)
        start = found.first[blocks[0] - 1] + blocks[1] * inner
        at = start[:, None] + np.arange(-MARGIN, CHAIN - MARGIN)
        inside = (at >= found.first[blocks[0] - 1][:, None]) & (at < found.first[blocks[0]][:, None])
        values = np.where(inside, evidence[np.clip(at, 0, len(evidence) - 1)], model.bias)
        scores, _ = marginals(values, model.moves)
        mine = inside & (np.arange(CHAIN) >= MARGIN) & (np.arange(CHAIN) < CHAIN - MARGIN)
        out[at[mine]] = scores[mine]
    return out


def offences(found: Words, toxic: np.ndarray, least: int = 3, evidence: float = 12.0) -> np.ndarray:
    """Hashes of the words that tell toxic texts from others.

    A word counts once for each word before it, and once for each word after it, and must pass on both counts:
    copies of a text, and copies with small edits, don't make their words suspicious.
    ``evidence`` is the log-likelihood ratio that the word's share of toxic uses must reach.
    """
    bad_use = toxic[np.repeat(np.arange(len(toxic)), np.diff(found.first))]
    h, passed = found.hashes, []
    for neighbour in (np.roll(h, 1), np.roll(h, -1)):
        _, once = np.unique(mix(h + mix(neighbour)), return_index=True)
        names, index = np.unique(h[once], return_inverse=True)
        bad, total = np.bincount(index, bad_use[once], len(names)), np.bincount(index, minlength=len(names))
        base = np.clip(bad.sum() / max(1, total.sum()), 1e-6, 1 - 1e-6)
        share = np.clip(bad / total, 1e-9, 1 - 1e-9)
        ratio = bad * np.log(share / base) + (total - bad) * np.log((1 - share) / (1 - base))
        passed.append(names[(bad >= least) & (share > 0.9) & (ratio > evidence)])
    return np.intersect1d(*passed)


def hashed_words(texts: Iterable[bytes], at_once: int = 1 << 21) -> Words:
    """The words of many texts, without their places, found a few megabytes at a time."""
    hashes, counts, held, size = [], [np.zeros(1, np.int64)], [], 0
    for text in itertools.chain(texts, [None]):
        if held and (text is None or size > at_once):
            found = words(np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)]), lower=True, between=BETWEEN)
            hashes.append(found.hashes)
            counts.append(np.diff(found.first))
            held, size = [], 0
        if text is not None:
            held.append(text)
            size += len(text)
    none = np.zeros(0, np.int64)
    return Words(none, none, np.concatenate([none.astype(np.uint64), *hashes]), np.cumsum(np.concatenate(counts)))


def train(texts: list[bytes], labels: list[int], steps: int = 150, stretches: int = 4000) -> Chain:
    """Label the tokens of the texts, then fit the chain by gradient ascent on its log-likelihood.

    All texts decide which words offend. The weights are fitted on up to ``stretches`` stretches of tokens that hold
    such a word, and about as many others, in the order of the texts; give these in random order.
    """
    found, toxic = hashed_words(texts), np.array(labels, float)
    bad = offences(found, toxic)
    text = np.repeat(np.arange(len(texts)), np.diff(found.first))
    truth = np.isin(found.hashes, bad) & (toxic[text] > 0)
    model = Chain(bad, np.zeros((len(bad), 3)), -4.0, np.zeros((2, 2)))
    # Chains around the offences, and as many elsewhere.
    n = len(truth) // CHAIN
    if not n or not len(bad):
        return model
    hit = truth[:n * CHAIN].reshape(n, CHAIN).any(1)
    rows = np.flatnonzero(hit)[:stretches]
    rows = np.sort(np.concatenate([rows, np.flatnonzero(~hit)[:len(rows) + 50]]))
    span = (rows[:, None] * CHAIN + np.arange(CHAIN)).ravel()
    part = Words(span, span, found.hashes[span], np.arange(0, len(span) + 1, CHAIN))
    y = truth[span].reshape(-1, CHAIN).astype(float)
    wanted = np.array([[((1 - y[:, :-1]) * (1 - y[:, 1:])).sum(), ((1 - y[:, :-1]) * y[:, 1:]).sum()],
                       [(y[:, :-1] * (1 - y[:, 1:])).sum(), (y[:, :-1] * y[:, 1:]).sum()]])
    at = np.minimum(np.searchsorted(bad, part.hashes), len(bad) - 1)
    known = (bad[at] == part.hashes).reshape(y.shape)
    at = at.reshape(y.shape)
    count = np.maximum(1, np.bincount(at[known], minlength=len(bad)))
    for _ in range(steps):
        p, moved = marginals(model.evidence(part).reshape(y.shape), model.moves)
        error = y - p
        before, after = np.zeros_like(error), np.zeros_like(error)
        before[:, :-1], after[:, 1:] = error[:, 1:], error[:, :-1]
        for column, e in enumerate((error, before, after)):
            model.weights[:, column] += 4 * np.bincount(at[known], e[known], len(bad)) / count - 0.002 * model.weights[:, column]
        model.bias += 4 * error.mean()
        model.moves += (wanted - moved) / y.size
    return model


def fit(sample: DataFrame, chars: int = 20_000_000) -> Chain:
    """Learn from ``text`` and ``label`` rows, the first ``chars`` bytes of them in a fixed order."""
    texts, labels, size = [], [], 0
    for row in sample.select("doc_id", "text", "label").orderBy(F.xxhash64(F.col("doc_id").cast("string"))).toLocalIterator():
        texts.append(row["text"].encode())
        labels.append(row["label"])
        if (size := size + len(texts[-1])) > chars:
            break
    return train(texts, labels)


def score(docs: DataFrame, model: Chain, doc_id: str = "doc_id", text: str = "text", *more: Column) -> DataFrame:
    """Every text's toxicity and where it offends: ``doc_id``, ``score``, ``spans``.

    ``score`` is the highest P(toxic) of a token; texts without words, and null ones, get 0. ``spans`` lists
    the byte offsets (start, end) of the tokens that are toxic rather than not.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))
    rows = id_and_text(docs, doc_id, text, *more)
    kept = [x for x in rows.columns if x != "text"]

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.loads(shared.value)
        for batch in batches:
            for part in slices(batch, "text", SMALL_SLICE):
                found = words(part.data, part.offsets, lower=True, between=BETWEEN)
                p = token_scores(model, found)
                best, some = np.zeros(len(part)), np.flatnonzero(np.diff(found.first))
                if len(some):
                    best[some] = np.maximum.reduceat(p, found.first[some])
                bad = np.flatnonzero(p >= 0.5)
                owner = np.searchsorted(found.first, bad, "right") - 1
                spans: list[list] = [[] for _ in range(len(part))]
                for i, start, end in zip(owner, found.starts[bad] - part.offsets[owner], found.ends[bad] - part.offsets[owner]):
                    spans[i].append({"start": start, "end": end})
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(x)[part.rows] for x in kept), pa.array(best),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], [*kept, "score", "spans"])

    fields = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in rows.schema if x.name != "text")
    return rows.mapInArrow(run, f"{fields}, score double, spans array<struct<start: long, end: long>>")


def without_toxic(docs: DataFrame, model: Chain, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose texts score below ``threshold``; null and empty texts stay."""
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.loads(shared.value)
        for batch in batches:
            bodies = pa.RecordBatch.from_arrays([batch.column(text).fill_null("")], ["text"])
            for part in slices(bodies, "text", SMALL_SLICE):
                found = words(part.data, part.offsets, lower=True, between=BETWEEN)
                bad = np.flatnonzero(token_scores(model, found) >= threshold)
                keep = np.ones(len(part), bool)
                keep[np.searchsorted(found.first, bad, "right") - 1] = False
                yield batch.slice(part.rows.start, len(part)).filter(pa.array(keep))

    return docs.mapInArrow(run, docs.schema)


def learn(spark: SparkSession, source_dir: str, sample_rows: int = 12_000) -> Chain:
    """The chain that up to ``sample_rows`` labelled documents of a source folder teach."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return fit(labelled_sample(docs, spark.read.parquet(f"{source_dir}/labels.parquet"), "toxic", sample_rows))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity score and offending offsets of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    scored = score(docs, learn(spark, source_dir), "doc_id", "text", held_out().alias("held_out"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
