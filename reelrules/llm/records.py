"""Token ids as length-delimited binary records with an offset index.

A record file is a run of records in ascending document order. Each record is

    length   unsigned 64-bit   bytes of the payload
    check    unsigned 32-bit   masked CRC-32 of the length field
    payload  signed 64-bit document id, then the token ids, each of ``width`` bytes
    check    unsigned 32-bit   masked CRC-32 of the payload

all little-endian. Beside the files, ``index/`` holds a Parquet table with one row a document
(file, offset, length), so a training job can read records in any order. Only files that the index
names belong to the data set: a task that was run twice may leave a file that nothing refers to.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from reelrules.llm.bpe import _read, cut
from reelrules.llm.text import id_and_text, slices
from reelrules.session import new_run_dir

NO_ID = -(2**63)
_LENGTH, _CHECK, _ID = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<q")


def masked(data: bytes) -> bytes:
    """The CRC-32 of ``data``, rotated and shifted so that checks of data holding checks stay strong."""
    crc = zlib.crc32(data)
    return _CHECK.pack(((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def frame(payload: bytes) -> bytes:
    length = _LENGTH.pack(len(payload))
    return b"".join([length, masked(length), payload, masked(payload)])


def record(doc_id: int | None, ids: bytes) -> bytes:
    return frame(_ID.pack(NO_ID if doc_id is None else doc_id) + ids)


def parse(payload: bytes, width: int) -> tuple[int | None, np.ndarray]:
    """The document id and token ids of a payload."""
    (doc_id,) = _ID.unpack(payload[:8])
    return None if doc_id == NO_ID else doc_id, np.frombuffer(payload, f"<u{width}", offset=8).astype("<u4")


def read_frames(file) -> Iterator[bytes]:
    """The payloads of a record file; raises ValueError where a check does not hold."""
    while head := file.read(12):
        if len(head) < 12 or masked(head[:8]) != head[8:]:
            raise ValueError("damaged record length")
        (length,) = _LENGTH.unpack(head[:8])
        body = file.read(length + 4)
        if len(body) < length + 4 or masked(body[:length]) != body[length:]:
            raise ValueError("damaged record")
        yield body[:length]


class WordEncoder:
    """Encodes texts word by word with a byte-level tokenizer, and remembers the words.

    When the memory is full, a new one begins; words of the last one move over when they come up again, so
    frequent words stay. Long words (texts without spaces) are encoded each time.
    """

    MEMORY = 450_000
    LONGEST = 48

    def __init__(self, definition: bytes, end_id: int):
        from tokenizers import Tokenizer

        full = Tokenizer.from_str(definition.decode())
        # Without the added tokens, whose names in a text are ordinary text.
        self.tokenizer = Tokenizer(full.model)
        self.tokenizer.pre_tokenizer = full.pre_tokenizer
        vocabulary = full.get_vocab()
        self.width = 2 if max(*vocabulary.values(), end_id) < 1 << 16 else 4
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.sizes[number] = len(token)  # byte-level tokens spell each byte as one character
        self.known: dict[str, bytes] = {}
        self.last: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Encode words, some hundred a call; the tokens' byte counts tell where each word ends."""
        for i in range(0, len(words), 200):
            some = words[i:i + 200]
            found = self.tokenizer.encode_batch_fast([some], is_pretokenized=True, add_special_tokens=False)[0].ids
            ids = np.array(found, np.int64)
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(x.encode()) for x in some]), "right")
            data, ends = ids.astype(f"<u{self.width}").tobytes(), (ends * self.width).tolist()
            self.known.update(zip(some, [data[start:end] for start, end in zip([0, *ends[:-1]], ends)]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, of ``width`` bytes each."""
        words = [cut(text) for text in texts]
        every = set(chain.from_iterable(words))
        unseen = every.difference(self.known)
        if len(self.known) + len(unseen) > self.MEMORY:
            self.known, self.last, unseen = {}, self.known, every
        again = unseen.intersection(self.last)
        self.known.update(zip(again, map(self.last.__getitem__, again)))
        unseen -= again
        self.learn(list(unseen))
        found = [b"".join(map(self.known.__getitem__, x)) for x in words]
        for word in unseen:
            if len(word) > self.LONGEST:
                del self.known[word]
        return found


_encoders: dict[int, WordEncoder] = {}


def _encoder(definition: bytes, end_id: int) -> WordEncoder:
    """The worker's encoder for a tokenizer definition."""
    if (key := hash((definition, end_id))) not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition, end_id)
    return _encoders[key]


def write_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                  doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` and write record files and their index to ``folder``.

    Null and empty texts become records of the end id alone. Ids must be integers; rows with equal
    or null ids are all written, nulls first. ``folder`` must be one that all executors reach. The
    tokenizer definition is broadcast; its size doesn't depend on the corpus.
    """
    definition = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_path))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value, end_id)
        width = encoder.width
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.records"
        system, path = FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        end, offset = end_id.to_bytes(width, "little"), 0
        with system.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                for piece in slices(batch, "text", 4 << 20):
                    rows = batch.slice(piece.rows.start, len(piece))
                    ids = rows.column("doc_id").to_pylist()
                    frames = [record(i, encoded + end)
                              for i, encoded in zip(ids, encoder.encode(rows.column("text").to_pylist()))]
                    sizes = np.array([len(x) for x in frames])
                    out.write(b"".join(frames))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([part] * len(ids)), pa.array([name] * len(ids)), pa.array(ids, pa.int64()),
                        pa.array(offset + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array([width] * len(ids)),
                        pa.array((sizes - 24) // width)],
                        ["part", "file", "doc_id", "offset", "length", "width", "n_tokens"])
                    offset += int(sizes.sum())

    rows = id_and_text(docs, doc_id, text).withColumn("doc_id", F.col("doc_id").cast("long"))
    index = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        write, "part long, file string, doc_id long, offset long, length long, width long, n_tokens long")
    index.write.parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read record files back: ``doc_id``, ``start``, ``ids`` (unsigned 32-bit, little-endian).

    ``start`` counts the ids of all records before this one, over all files. Every check is tested.
    """
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("part", "file", "width").agg(F.sum("n_tokens").alias("n"))
    # One row a file; the running total needs them in order.
    files = files.withColumn("first", F.sum("n").over(Window.orderBy("part")) - F.col("n"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                start, width, out, size = row["first"], row["width"], [], 0
                with system.open_input_stream(f"{path}/{row['file']}", buffer_size=1 << 20) as file:
                    for payload in read_frames(file):
                        doc_id, ids = parse(payload, width)
                        out.append((doc_id, start, ids.tobytes()))
                        start, size = start + len(ids), size + len(payload)
                        if size > 8 << 20:
                            yield _rows(out)
                            out, size = [], 0
                yield _rows(out)

    # An explicit number, or adaptive execution would merge these few rows into one task.
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return files.repartition(tasks, "file").mapInArrow(read, "doc_id long, start long, ids binary")


def _rows(out: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*out)) or [(), (), ()]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary())],
        ["doc_id", "start", "ids"])


def token_records(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write every document's ids as records, read them back, and list where each one begins."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = new_run_dir(spark, "token-records")
    write_records(docs, folder, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id)
    return read_records(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
