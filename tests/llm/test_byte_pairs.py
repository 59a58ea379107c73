import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from paylake.llm.byte_pairs import BytePairEncoder, byte_pair_round_trip, encode_texts, read_vocabulary, vocabulary_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return read_vocabulary(vocabulary_path())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("same", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def encoder(ranks):
    return BytePairEncoder(ranks)


def ids(encoder, text):
    return np.frombuffer(encoder.encode([text])[0], dtype="<u4").tolist()


TEXTS = [
    "", " ", "\n\n  x", "it's We'LL 'll 12³४ a b c", "\x1c\x1d a\x85b", "<|endoftext|>", "naïve 東京都 🙂🙂 é",
    "a" * 5000, "abcdefgh" * 300, "   \t\n" * 90 + "z", "é" * 127, "é" * 129, "x" * 255 + " " + "x" * 257,
]


@pytest.mark.parametrize("text", TEXTS)
def test_same_ids_as_the_library(encoder, library, text):
    assert ids(encoder, text) == library.encode_ordinary(text)
    assert encoder.decode(encoder.encode([text])[0]) == text.encode()


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=60) | st.text("abet hino'.\n 12", max_size=80))
def test_any_text(encoder, library, text):
    assert ids(encoder, text) == library.encode_ordinary(text)


def test_missing_texts_and_ids(spark, ranks):
    rows = [(None, None, "a"), (1, "", "b"), (1, "one two", "c"), (1, "one two", "c")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    out = encode_texts(frame, ranks).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in out) == [(0, 0), (1, 0), (1, 2), (1, 2)]
    assert encode_texts(frame.limit(0), ranks).collect() == []


def test_corpus(spark, sf001, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = byte_pair_round_trip(spark, sf001).collect()
    assert len(got) == len(texts)
    for r in got:
        want = np.array(library.encode_ordinary(texts[r.doc_id]), dtype="<u4").tobytes()
        assert (r.n_tokens, r.ids_sha256) == (len(want) // 4, hashlib.sha256(want).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
