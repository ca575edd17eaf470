"""Language identification by cross-parsing.

For each language, a suffix automaton of sample text knows every string that occurs in the sample.
A text is parsed greedily into the longest phrases that the automaton knows; text in the sample's
language needs fewer of them. The number of phrases a character, weighted by the entropy of a phrase
(the logarithm of the longest sample's length), is the cross-entropy estimate by which languages compete.
All languages share that weight, so a phrase is not cheaper in a language of which there is little text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from reelrules.llm.text import id_and_text

# Texts are parsed in pieces of this many characters, side by side; a piece ends a phrase.
PIECE = 512
# Letters told apart: the most frequent ones of the samples. Others go by their place in Unicode, so scripts differ.
FREQUENT, OTHERS = 48, 16
SYMBOLS = FREQUENT + OTHERS
_IGNORED = 255


def suffix_automaton(codes: list[int], symbols: int) -> np.ndarray:
    """The automaton of a sequence as a table: state * symbols + code -> next state, or 0."""
    table = np.zeros((2 * len(codes) + 2, symbols), np.int32)
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and code not in steps[state]:
            steps[state][code] = new
            state = link[state]
        if state >= 0:
            follow = steps[state][code]
            if length[follow] == length[state] + 1:
                link[new] = follow
            else:
                copy = len(steps)
                steps.append(dict(steps[follow]))
                link.append(link[follow])
                length.append(length[state] + 1)
                while state >= 0 and steps[state].get(code) == follow:
                    steps[state][code] = copy
                    state = link[state]
                link[follow] = link[new] = copy
        last = new
    for state, step in enumerate(steps):
        for code, follow in step.items():
            table[state, code] = follow
    return table[:len(steps)]


class CrossParser:
    """Parses texts with the automaton of each language's sample."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        counts = Counter(c for x in samples.values() for c in x.lower() if c.isalpha() or c == " ")
        # Digits, punctuation and markup tell nothing about the language and are left out.
        self.codes = np.array([FREQUENT + (i >> 8) % OTHERS if chr(i).isalpha() else _IGNORED for i in range(0x110000)], np.uint8)
        for i, (char, _) in enumerate(counts.most_common(FREQUENT)):
            self.codes[ord(char)] = i
        self.tables, longest = [], 0
        for language in self.languages:
            codes = self._codes(samples[language])
            table = suffix_automaton(codes.tolist(), SYMBOLS)
            # Where no phrase goes on, the next one begins with this character: the lowest bit says so.
            begins = (table == 0)
            table = np.where(begins, table[0], table) << 1 | begins
            self.tables.append(table.astype(np.int32).ravel())
            longest = max(longest, len(codes))
        self.weight = np.log2(longest + 2)

    def _codes(self, text: str) -> np.ndarray:
        codes = self.codes[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
        return codes[codes != _IGNORED]

    def costs(self, texts: list[str]) -> np.ndarray:
        """Bits a character of each text under each language."""
        codes = [self._codes(x) for x in texts]
        sizes = np.array([len(x) for x in codes])
        pieces = -(-sizes // PIECE)
        owner = np.repeat(np.arange(len(texts)), pieces)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(np.cumsum(sizes) - sizes, pieces) + number * PIECE
        lengths = np.minimum(PIECE, sizes[owner] - number * PIECE)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths, owner = starts[order], lengths[order], owner[order]
        data = np.concatenate([*codes, np.zeros(1, np.uint8)])
        active = np.searchsorted(-lengths, -np.arange(PIECE), "left")
        states = np.zeros((len(self.tables), len(starts)), np.int32)
        phrases = np.ones((len(self.tables), len(starts)), np.int32)
        for step in range(PIECE):
            n = active[step]
            if not n:
                break
            now = data[starts[:n] + step]
            for table, state, phrase in zip(self.tables, states, phrases):
                found = table[state[:n] * SYMBOLS + now]
                phrase[:n] += found & 1
                state[:n] = found >> 1
        totals = np.array([np.bincount(owner, x, len(texts)) for x in phrases]) * self.weight
        return (totals / np.maximum(sizes, 1)).T


def sample_texts(docs: DataFrame, lang: str, rows: int, chars: int) -> dict[str, str]:
    """Up to ``rows`` texts and ``chars`` characters of each language, the same ones each time.

    Rows are chosen by a hash of their id before any text is read, so no more than ``rows`` texts a
    language ever leave the executors. A text gives at most four times its even share of ``chars``, from a place
    that the hash of its id chooses: openings alone would teach titles and greetings.
    """
    most = 4 * chars // rows
    ids = docs.select("doc_id", F.col(lang).alias("_lang"), F.xxhash64(F.col("doc_id").cast("string")).alias("_order"))
    best = Window.partitionBy("_lang").orderBy("_order", "doc_id")
    ids = ids.where("_lang is not null").withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= rows)
    # At most ``rows`` ids for each language.
    picked = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    start = F.pmod("_order", F.greatest(F.length("text") - most + 1, F.lit(1))).cast("int") + 1
    picked = picked.select("_lang", "_rank", F.substr("text", start, F.lit(most)).alias("text")).collect()
    samples: dict[str, str] = {}
    for row in sorted(picked, key=lambda x: (x["_lang"], x["_rank"])):
        samples[row["_lang"]] = (samples.get(row["_lang"], "") + "\n" + (row["text"] or ""))[:chars]
    return samples


def identify(docs: DataFrame, samples: dict[str, str], doc_id: str = "doc_id", text: str = "text",
             *more: Column) -> DataFrame:
    """The most likely language of every text: ``doc_id``, ``lang_pred``, ``score``.

    ``score`` is the probability that the costs of the languages imply, from 0 to 1. Texts that are null
    or have no letter get ``und`` and 0, and so do all texts if there is no sample. Equal costs go to the
    language that comes first in the alphabet. The samples are sent to all workers; their size is fixed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                known = part.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
                texts = [x if ok else "" for x, ok in zip(part.column("text").to_pylist(), known)]
                names, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
                if parser.languages:
                    costs = parser.costs(texts)
                    best = costs.argmin(1)
                    odds = np.exp2(8 * (costs.min(1)[:, None] - costs)).sum(1)
                    names = np.where(known, np.array(parser.languages, object)[best], "und")
                    scores = np.where(known, 1 / odds, 0.0)
                kept = [part.column(i) for i, name in enumerate(part.schema.names) if name not in ("text", "lettered")]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(names, pa.string()), pa.array(scores)],
                    [*(x for x in part.schema.names if x not in ("text", "lettered")), "lang_pred", "score"])

    rows = id_and_text(docs, doc_id, text, *more)
    rows = rows.withColumn("lettered", F.col("text").rlike(r"\p{L}"))
    fields = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in rows.schema if x.name not in ("text", "lettered"))
    return rows.mapInArrow(run, f"{fields}, lang_pred string, score double")


_parsers: dict[int, CrossParser] = {}


def _parser(samples: dict[str, str]) -> CrossParser:
    key = hash(tuple(sorted(samples.items())))
    if key not in _parsers:
        _parsers.clear()
        _parsers[key] = CrossParser(samples)
    return _parsers[key]


def document_languages(spark: SparkSession, source_dir: str, sample_rows: int = 60, sample_chars: int = 60_000) -> DataFrame:
    """The predicted language of every document, learned from a fixed part of the labelled ones.

    Of the documents whose id hashes to fold 1 to 4 of 5, ``sample_rows`` a language are learned from.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    samples = sample_texts(docs.where(~held_out), "lang", sample_rows, sample_chars)
    return identify(docs, samples, "doc_id", "text", held_out.alias("held_out"))
