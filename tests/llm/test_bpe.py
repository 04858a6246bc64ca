import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from nightmart.llm import bpe
from nightmart.llm.merge_replay import Vocabulary, replay_merges
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

# Standard pre-tokenization pattern for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    lines = (tokenizer_dir / "byte_bpe_multi_50k.tiktoken").read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary.from_ranks(ranks)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", min_size=1, max_size=30), max_size=8),
)
def test_replay_merges_matches_tiktoken_for_any_rank_order(tokens, words):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        token.encode(): n for n, token in enumerate(tokens, 256)
    }
    token_ids = replay_merges(
        pa.array(words, pa.string()), Vocabulary.from_ranks(ranks)
    )
    assert token_ids.to_pylist() == list(
        map(make_tiktoken_encoder(ranks).encode_ordinary, words)
    )


@pytest.mark.parametrize("shared_word_bytes", [0, 2**20])
def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, ranks, vocabulary, shared_word_bytes
):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("  \n\t'stl1.é中  \x1f", k=40)) for _ in range(300)
    ]
    texts += texts[-2:]
    doc_ids = [*range(len(texts) - 2), len(texts) - 4, None]
    encoded_df = bpe.encode(
        make_documents_df(spark, texts, doc_ids),
        vocabulary,
        shared_word_bytes=shared_word_bytes,
    )
    rows = bpe.decode(encoded_df, vocabulary).collect()
    reference_encoder = make_tiktoken_encoder(ranks)

    assert [row.doc_id for row in rows] == doc_ids
    for row, text in zip(rows, texts):
        assert np.frombuffer(
            row.ids, "<u4"
        ).tolist() == reference_encoder.encode_ordinary(text or "")
        assert row.decoded == (text or "").encode()


def test_pretokenization_matches_tiktoken_across_unicode_scripts_and_versions(
    spark, ranks, vocabulary
):
    # An apostrophe starts a new pre-token after a letter, digit or whitespace, but not after any other character.
    planes = [range(0xD800), range(0xE000, 0x20000), range(0x20000, 0x40000, 16)]
    texts = [
        "".join(f"{chr(code_point)}'s " for code_point in code_points)
        for code_points in planes
    ]
    reference_encoder = make_tiktoken_encoder(ranks)
    for row, text in zip(
        bpe.encode(make_documents_df(spark, texts), vocabulary).collect(),
        texts,
        strict=True,
    ):
        assert np.array_equal(
            np.frombuffer(row.ids, "<u4"), reference_encoder.encode_ordinary(text)
        )


def test_invalid_token_ids_decode_to_null(spark, ranks, vocabulary):
    valid_id, unknown_id = (
        token_id.to_bytes(4, "little") for token_id in (ranks[b"a"], 60_000)
    )
    rows = list(enumerate([None, b"\x01", valid_id + unknown_id, b"", valid_id]))
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids binary").coalesce(1)
    assert [row.decoded for row in bpe.decode(encoded_df, vocabulary).collect()] == [
        None,
        None,
        None,
        b"",
        b"a",
    ]


def test_encode_and_decode_handle_empty_input(spark, vocabulary):
    assert bpe.decode(
        bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()
