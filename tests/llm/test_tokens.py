import io
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from reelrules.llm import bpe, records
from reelrules.session import new_run_dir

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoder_equals_the_reference_tokenizer(texts):
    with open(RANKS, "rb") as file:
        ranks = bpe.read_ranks(file.read())
    other = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    samples = ["".join(rng.choice(" \n\t'sabtheéß漢1\0!") for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    samples += [t or "" for _, t in texts] + ["a" * 5000, "it's  <|endoftext|>"]
    encoder = bpe.Encoder(ranks)
    for text, ids in zip(samples, encoder.encode(samples)):
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_encode_decode_returns_every_text(docs, texts, empty):
    found = {r.doc_id: bytes(r.decoded) for r in bpe.encode_decode(docs, RANKS).collect()}
    assert found == {i: (t or "").encode() for i, t in texts}
    assert bpe.encode_decode(empty, RANKS).count() == 0


def test_records_hold_all_ids_in_order(spark, docs, texts):
    folder = new_run_dir(spark, "records-test")
    records.write_records(docs, folder, TOKENIZER, end_id=2)
    found = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in records.read_records(spark, folder).collect()}
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    start = 0
    for i, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert found[i] == (start, ids)
        start += len(ids)


def test_damaged_records_are_noticed():
    data = records.record(5, b"\1\0\2\0") + records.record(None, b"")
    assert [records.parse(x, 2)[0] for x in records.read_frames(io.BytesIO(data))] == [5, None]
    for at in (0, 9, 14, 25):
        with pytest.raises(ValueError):
            list(records.read_frames(io.BytesIO(data[:at] + bytes([data[at] ^ 1]) + data[at + 1:])))
