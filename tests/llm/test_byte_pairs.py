"""Byte-level BPE by recursive queries against the tiktoken library, on texts made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from pedalwork.llm import byte_pairs

RANKS_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def pairs():
    return byte_pairs.BytePairs(RANKS_FILE)


@pytest.fixture(scope="module")
def library(pairs):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=pairs.ranks, special_tokens={})


def _agree(pairs, library, texts):
    ids, ends = pairs.encode(texts)
    lengths = np.diff(ends, prepend=0)
    for text, own in zip(texts, np.split(ids, ends[:-1]), strict=True):
        assert own.tolist() == library.encode_ordinary(text), ascii(text[:80])
    assert pairs.decode(ids, lengths) == [text.encode() for text in texts]


def test_random_texts(pairs, library):
    rng = random.Random(3)
    letters = "abz 1'sé\n\t \x85\x1c漢字かな!-🎉"
    _agree(pairs, library, ["".join(rng.choice(letters) for _ in range(rng.randint(0, 50))) for _ in range(3000)])


def test_very_long_words(pairs, library):
    rng = random.Random(4)
    texts = [
        " " * 40_000 + "x" + "\n" * 40_000,
        "a" * 40_000,
        "".join(rng.choice("abcdefghij") for _ in range(20_000)),
        "".join(rng.choice("ACGT") for _ in range(5_000)),
        "​" * 20_000,
        "blahthe" * 5_000,
    ]
    _agree(pairs, library, texts)


def test_slices_and_forgetting_change_nothing(pairs, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "SLICE_CHARS", 30)
    monkeypatch.setattr(byte_pairs, "REMEMBERED_PIECES", 5)
    _agree(pairs, library, ["It's 12  words,\n\n and   more! " * 20, "", "no-blank" * 30, "It's back"])


def test_documents_come_back(spark, library):
    texts = ["one <|endoftext|> two", None, "", "Ünï cödé\r\n", "one <|endoftext|> two"]
    docs = spark.createDataFrame([(i if i else None, t, [9]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    encoded = byte_pairs.encode_texts(docs, RANKS_FILE)
    expected = sorted(((i if i else None, library.encode_ordinary(t or "")) for i, t in enumerate(texts)), key=str)
    assert sorted(((r.doc_id, r.ids) for r in encoded.collect()), key=str) == expected
    decoded = byte_pairs.decode_ids(encoded, RANKS_FILE)
    assert {r.doc_id: bytes(r.decoded).decode() for r in decoded.collect()} == {i if i else None: t or "" for i, t in enumerate(texts)}
    nothing = spark.createDataFrame([], docs.schema)
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(nothing, RANKS_FILE), RANKS_FILE).count() == 0


def test_query_digests(spark, library, tmp_path):
    text = "Digest of these words."
    spark.createDataFrame([(7, text)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    row = byte_pairs.run_byte_pair_round_trip(spark, str(tmp_path)).first()
    ids = library.encode_ordinary(text)
    digest = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert tuple(row) == (7, len(ids), digest, hashlib.sha256(text.encode()).hexdigest())
