"""Token ids against an independent encoder, and the round trip back to bytes."""

import os
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from logetl.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_the_reference_encoder_and_decode_to_the_text(spark, ranks):
    rng = random.Random(12)
    bits = ["the ", "Straße", "aaaa", "été", " 123", "'s", "\n\n", "  ", "漢字", "🔑", "x", "=", "\x00", "\x1c", "\x85", " ", "<|endoftext|>", "ing", " ", " ", "\t", "\u3000", "a b, c. "]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "a" * 20_001, "ab" * 400, "=" * 999 + "漢字仮名" * 90, "".join(chr(rng.randint(97, 122)) for _ in range(700))]
    texts += ["word " * 30_000, " "]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "id int, text string, Tokens int")
    rows = byte_pairs.decode(byte_pairs.encode(df, ranks), ranks).collect()
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks), special_tokens={})
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.id] or ""
        assert r.tokens == plain.encode_ordinary(text), text[:80]
        assert r.decoded == text.encode()


def test_large_ids_make_no_wrong_pairs():
    ranks = {bytes([i]): i for i in range(256)} | {b"xy": 65536 + ord("c"), b"axy": 70_000}
    assert byte_pairs.Encoder(ranks).encode(pa.array(["bc", "axyc"])).to_pylist() == [[ord("b"), ord("c")], [70_000, ord("c")]]


def test_memory_does_not_grow_with_the_batch(monkeypatch, ranks):
    monkeypatch.setattr(byte_pairs, "MAX_MEMO", 100)
    monkeypatch.setattr(byte_pairs, "TEXT_SLICE", 1000)
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(20)) for _ in range(200)]
    known = byte_pairs.read_ranks(ranks)
    coder = byte_pairs.Encoder(known)
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=known, special_tokens={})
    assert coder.encode(pa.array(texts)).to_pylist() == [plain.encode_ordinary(t) for t in texts]
    assert len(coder.pieces) < 500  # of 4000


def test_no_rows_and_null_ids(spark, ranks):
    assert byte_pairs.encode(spark.createDataFrame([], "text string"), ranks).count() == 0
    (row,) = byte_pairs.decode(spark.range(1).select(F.lit(None).cast("array<int>").alias("tokens")), ranks).collect()
    assert row.decoded == b""
