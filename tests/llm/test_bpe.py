"""Test BPE encoding against tiktoken and check that decoding round-trips."""

import os
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    with_conflicting_columns,
)
from visitmart.llm.arrays import to_list_array
from visitmart.llm.bpe import SPLIT_PATTERN, Vocabulary, decode, encode, round_trip

BYTE_RANKS = {bytes([code]): code for code in range(256)}


@pytest.fixture(
    scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
)
def vocabulary(request):
    return Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


@pytest.fixture(scope="module")
def expected(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None)
@given(st.lists(st.text("aaeo  nst.-0'\né中") | st.text(), min_size=1))
def test_encoding_matches_tiktoken(vocabulary, expected, texts):
    assert to_list_array(*vocabulary.encode(pa.array(texts))).to_pylist() == list(
        map(expected, texts)
    )


def test_pretokenization_matches_tiktoken_across_code_points(vocabulary, expected):
    """An apostrophe attaches to a preceding symbol, but starts a new pre-token after a letter or a number."""
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    texts = [
        "'s".join(characters[start : start + 4096]) + "'s"
        for start in range(0, len(characters), 4096)
    ]
    encoded = to_list_array(*vocabulary.encode(pa.array(texts))).to_pylist()
    assert [i for i, text in enumerate(texts) if encoded[i] != expected(text)] == []


def test_edge_case_texts_round_trip_with_small_shards(spark, vocabulary, expected):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|> isn't special"]
    encoded_df = encode(
        with_conflicting_columns(make_corpus(spark, texts), "token_ids", "decoded"),
        vocabulary,
        True,
        shard_bytes=100,
    )
    expected_by_id = {
        i: (expected(text or ""), (text or "").encode(), True)
        for i, text in enumerate(texts)
    }
    assert (
        collect_by_id(
            decode(encoded_df, vocabulary), "token_ids", "decoded", "decodes_to_text"
        )
        == expected_by_id
    )


def test_round_trip_packs_token_ids_for_every_row(spark, vocabulary, expected):
    token_ids = expected("größer als")
    result = round_trip(
        make_corpus(spark, ["größer als"] * 3, doc_id=[1, 1, None]), vocabulary
    )
    expected_row = (
        len(token_ids),
        struct.pack(f"<{len(token_ids)}I", *token_ids),
        "größer als".encode(),
    )
    assert (
        result.select("n_tokens", "packed_ids", "decoded").collect()
        == [expected_row] * 3
    )


def test_unknown_ids_decode_to_null(spark):
    token_id_lists = [[104, 105], [], None, [104, 256], [-1], [None]]
    encoded_df = spark.createDataFrame(
        enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    decoded_df = decode(encoded_df, Vocabulary.from_ranks(BYTE_RANKS))
    assert collect_by_id(decoded_df, "decoded") == {
        0: b"hi",
        1: b"",
        2: b"",
        3: None,
        4: None,
        5: None,
    }


def test_rejects_ranks_with_invalid_merge_order():
    with pytest.raises(ValueError, match="no merge"):
        Vocabulary.from_ranks(BYTE_RANKS | {b"abc": 256, b"ab": 257})
