"""Packed sequences: exact round trip of token ids, gapless places, little padding."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rootscope.llm.packing import load_tokenizer, pack_documents, pack_lengths, packed_sequences


@pytest.fixture(scope="module")
def published():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aB'sé1 _-\n\t\r  \u0085\x1c日🙂")), max_size=30) | st.text())
def test_ids_equal_the_published_tokenizer(published, text):
    ids = np.frombuffer(load_tokenizer(os.environ["TOKENIZER_DIR"]).encode(text), "<u4").tolist()
    assert ids == published.encode(text, add_special_tokens=False).ids


def test_special_token_in_text(published):
    text = "a <|endoftext|> b"
    ids = np.frombuffer(load_tokenizer(os.environ["TOKENIZER_DIR"]).encode(text), "<u4").tolist()
    assert ids == published.encode(text, add_special_tokens=False).ids


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 50), max_size=30))
def test_patterns_hold_the_histogram(histogram):
    found: dict[int, int] = {}
    for pattern in pack_lengths(histogram, 64):
        assert 0 < sum(pattern.lengths) <= 64 and pattern.count > 0
        for length in pattern.lengths:
            found[length] = found.get(length, 0) + pattern.count
    assert found == histogram


def check(rows, texts, published, capacity):
    """Every token of every document lies in one piece, and pieces fill sequences from 0 on."""
    sequences, documents = {}, {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length, row.sequence_length))
        documents.setdefault(row.doc_id, []).append((row.start, np.frombuffer(row.token_ids, "<u4")))
        assert len(row.token_ids) == 4 * row.length
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        at = 0
        for offset, length, _ in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity and {p[2] for p in pieces} == {at}
    for doc_id, text in texts.items():
        at, ids = 0, []
        for start, piece in sorted(documents[doc_id], key=lambda p: p[0]):
            assert start == at
            at += len(piece)
            ids += piece.tolist()
        assert ids == [*published.encode(text or "", add_special_tokens=False).ids, 1]


def test_round_trip_of_odd_texts(spark, published):
    rng = random.Random(3)
    texts = {0: None, 1: "", 2: " ", 3: "word " * 5000, 4: "x" * 3000, 5: "same", 6: "same"}
    texts |= {i: " ".join(rng.choices(["alpha", "beta,", "été", "12"], k=rng.randrange(90))) for i in range(7, 60)}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, length int")
    check(pack_documents(docs.repartition(5), sequence_tokens=64).collect(), texts, published, 64)
    assert pack_documents(docs.limit(0)).count() == 0
    repeated = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    assert pack_documents(repeated).count() == 3


def test_stored_documents(spark, small_dir, published):
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    packed = pack_documents(spark.read.parquet(f"{small_dir}/documents.parquet")).collect()
    check(packed, texts, published, 2048)
    lengths = {r.sequence_id: r.sequence_length for r in packed}.values()
    assert sum(lengths) > 0.98 * 2048 * len(lengths)
    assert packed_sequences(spark, small_dir).count() == len(packed)
