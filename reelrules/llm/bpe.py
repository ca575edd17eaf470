"""Byte-level BPE encoding and decoding with a rank queue.

Pairs that can merge wait in one bucket per merge rank, each holding the positions of its left
parts in a linked list. All new pre-tokens of a batch share one queue, so a bucket is merged with
a few array operations. A three-level bitmap marks the ranks in use, so the next rank is found
with three find-first-set steps whatever the number of waiting pairs, and merging a pre-token
of n bytes takes O(n log n) steps even when it is millions of bytes long. Entries whose pair has
changed meanwhile are skipped when they come up.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from reelrules.llm.text import frugal, id_and_text, slices

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded words that a worker remembers before it starts afresh, and the length from which it forgets them at once.
MEMORY = 250_000
LONGEST = 48
# Bytes of text whose new words are encoded together: more take fewer steps, and more memory.
SLICE = 2 << 20


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Parse a rank file: one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class RankQueue:
    """Positions waiting under integer ranks; pops all positions of the lowest rank."""

    def __init__(self, ranks: int):
        self.low = [0] * ((ranks >> 6) + 1)
        self.middle = [0] * ((ranks >> 12) + 1)
        self.top = 0
        self.buckets: dict[int, list[np.ndarray]] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for start, stop, rank in zip(cuts, [*cuts[1:], len(ranks)], ranks[cuts].tolist()):
            if rank in self.buckets:
                self.buckets[rank].append(positions[start:stop])
                continue
            self.buckets[rank] = [positions[start:stop]]
            self.low[rank >> 6] |= 1 << (rank & 63)
            self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
            self.top |= 1 << (rank >> 12)

    def pop(self) -> tuple[int, np.ndarray]:
        high = (self.top & -self.top).bit_length() - 1
        bits = self.middle[high]
        word = high << 6 | (bits & -bits).bit_length() - 1
        bits = self.low[word]
        rank = word << 6 | (bits & -bits).bit_length() - 1
        self.low[word] = bits & (bits - 1)
        if not self.low[word]:
            self.middle[high] &= self.middle[high] - 1
            if not self.middle[high]:
                self.top &= self.top - 1
        bucket = self.buckets.pop(rank)
        return rank, bucket[0] if len(bucket) == 1 else np.concatenate(bucket)


class Encoder:
    """Encodes texts to the ids of a rank table and back."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        tokens = sorted(ranks.items(), key=lambda item: item[1])
        size = tokens[-1][1] + 1
        self.lengths = np.zeros(size, np.int64)
        self.lengths[[rank for _, rank in tokens]] = [len(token) for token, _ in tokens]
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(token for token, _ in tokens), np.uint8)
        self.single = np.array([ranks[bytes([i])] for i in range(256)])
        # Every way to put a token together from two others: (left, right) -> token.
        joins = [(ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in tokens
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        self.pairs, self.joined = map(np.array, zip(*sorted(joins)))
        # Tokens after whose making a pair of lower rank can appear beside them.
        self.unsettled = np.zeros(size, bool)
        for part in (self.pairs >> 32, self.pairs & 0xFFFFFFFF):
            self.unsettled[part[self.joined < part]] = True
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.joined[at], -1)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each pre-token; all of them share one queue."""
        sizes = np.array([len(x) for x in pieces])
        firsts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(pieces), np.uint8)
        n = len(data)
        head = np.zeros(n + 1, bool)
        head[firsts], head[n] = True, True
        owner = np.repeat(np.arange(len(pieces)), sizes)
        token = self.single[data]
        # The part that starts at i ends at after[i]; the part before it starts at before[i].
        after, before = np.arange(1, n + 1), np.arange(-1, n)
        waits = np.full(n, -1)
        live = np.ones(n, bool)
        queue = RankQueue(len(self.lengths))

        def wait(at: np.ndarray) -> None:
            ranks = self._rank(token[at], token[after[at]])
            waits[at] = ranks
            some = ranks >= 0
            if some.any():
                queue.push(ranks[some], at[some])

        wait(np.flatnonzero(~head[1:]))
        while queue.top:
            rank, at = queue.pop()
            at = at[waits[at] == rank]
            if not len(at):
                continue
            if len(at) > 1:
                at = np.unique(at)
                if self.unsettled[rank]:  # one merge a pre-token, as a lower rank may come next
                    take = np.diff(owner[at], prepend=-1) != 0
                else:  # of overlapping pairs every other one, from the left
                    starts = np.append(True, after[at[:-1]] != at[1:])
                    index = np.arange(len(at))
                    take = (index - np.maximum.accumulate(np.where(starts, index, 0))) % 2 == 0
                if not take.all():
                    rest = at[~take]
                    queue.push(np.full(len(rest), rank), rest)
                    at = at[take]
            gone = after[at]
            end = after[gone]
            after[at], before[end], token[at] = end, at, rank
            waits[gone], live[gone] = -1, False
            waits[at] = -1
            wait(np.concatenate([at[~head[end]], before[at[~head[at]]]]))
        ids = token[live].astype("<u4").tobytes()
        ends = np.cumsum(np.add.reduceat(live, firsts, dtype=np.int64)) * 4
        return [ids[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _learn(self, words: set[str]) -> None:
        """Encode words that aren't known yet."""
        if len(self.words) + len(words) > MEMORY:
            self.words.clear()
        if len(self.pieces) > MEMORY:
            self.pieces.clear()
        splits = {word: self.split(word) for word in words}
        new = [x for x in set().union(*splits.values()) if x not in self.pieces]
        raw = [x.encode() for x in new]
        whole = [self.ranks.get(x) for x in raw]
        merged = iter(self.merge(rest) if (rest := [x for x, rank in zip(raw, whole) if rank is None]) else [])
        for piece, rank in zip(new, whole):
            self.pieces[piece] = next(merged) if rank is None else rank.to_bytes(4, "little")
        for word, split in splits.items():
            self.words[word] = b"".join([self.pieces[x] for x in split])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return encode_words(texts, self.words, self._learn)

    def decode(self, ids: bytes) -> bytes:
        ids = np.frombuffer(ids, "<u4")
        lengths = self.lengths[ids]
        shift = self.offsets[ids] - (np.cumsum(lengths) - lengths)
        return self.flat[np.arange(lengths.sum()) + np.repeat(shift, lengths)].tobytes()


# A match of the split pattern never runs over a space that a non-space follows: the space always
# begins the next match. So texts can be cut there, and each word be encoded once.
_NOT_A_CUT = re.compile(r" (?!\S)|\0")
_CUT = re.compile(r" (?=\S)")


def cut(text: str) -> list[str]:
    """Split a text before each single space that begins a pre-token."""
    if _NOT_A_CUT.search(text):
        first, *rest = _CUT.split(text)
        return [first, *(" " + x for x in rest)]
    return text.replace(" ", "\0 ").split("\0")


def encode_words(texts: list[str], known: dict[str, bytes], learn: Callable[[set[str]], None]) -> list[bytes]:
    """Encode texts word by word; ``learn`` adds words to ``known`` and may first empty it."""
    unseen: set[str] = set()
    for text in texts:
        unseen.update(cut(text))
    every = len(unseen)
    unseen.difference_update(known)
    if len(known) + len(unseen) > MEMORY and len(unseen) < every:
        unseen = set().union(*map(cut, texts))
    if unseen:
        learn(unseen)
    found = [b"".join([known[x] for x in cut(text)]) for text in texts]
    for word in unseen:
        if len(word) > LONGEST:
            known.pop(word, None)
    return found


_encoders: dict[int, Encoder] = {}


def _encoder(lines: bytes, pattern: str) -> Encoder:
    """The worker's encoder for a rank file, with the words it remembers."""
    if (key := hash((lines, pattern))) not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(read_ranks(lines), pattern)
    return _encoders[key]


def encode_decode(docs: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text",
                  pattern: str = PATTERN) -> DataFrame:
    """Each text's ids and the bytes that they decode to: ``doc_id``, ``ids``, ``decoded``.

    ``ids`` are little-endian unsigned 32-bit integers. Null and empty texts have no ids. Rows with
    equal ids or texts are all kept. The rank file is read once by the driver and broadcast: its
    size is that of a vocabulary, whatever the corpus. Characters that only the newest Unicode
    version assigns may split differently from libraries built for an earlier one.
    """
    lines = docs.sparkSession.sparkContext.broadcast(_read(ranks_path))

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(lines.value, pattern)
        for batch in batches:
            for piece in slices(batch, "text", SLICE):
                part = batch.slice(piece.rows.start, len(piece))
                ids = encoder.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())],
                    ["doc_id", "ids", "decoded"])
        # The worker lives on, and other jobs need its memory.
        encoder.words.clear()
        encoder.pieces.clear()

    rows = id_and_text(docs, doc_id, text)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def token_digests(spark, source_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of every document."""
    from pyspark.sql import functions as F

    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    done = encode_decode(docs, ranks_path)
    return done.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
