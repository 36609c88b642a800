"""Tests that byte-level BPE matches tiktoken on full texts and decodes back to the original bytes."""

from __future__ import annotations

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from skyheft.llm import byte_pairs, tables
from tests.llm import corpus


@pytest.fixture(scope="module")
def tokenizer():
    return byte_pairs.Tokenizer(tables.get_rank_file_path())


@pytest.fixture(scope="module")
def eager_cutter():
    return byte_pairs.Tokenizer(tables.get_rank_file_path(), chunk_chars=2)


@pytest.fixture(scope="module")
def library(tokenizer):
    return tiktoken.Encoding(
        "t",
        pat_str=byte_pairs.SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, tokenizer, library):
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, corpus.make_edge_case_documents())
    )
    rows = byte_pairs.decode(byte_pairs.encode(docs, tokenizer), tokenizer).collect()
    assert len(rows) == len(corpus.make_edge_case_documents())
    corpus.assert_columns_pass_through(rows)
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert (row.n_tokens, row.decoded) == (
            len(row.token_ids),
            (row.text or "").encode(),
        )


def test_encode_and_verify_matches_tiktoken(spark, tokenizer, library):
    for row in byte_pairs.encode_and_verify(
        corpus.create_documents_df(spark, corpus.make_edge_case_documents()), tokenizer
    ).collect():
        assert row.round_trips and row.token_ids == library.encode_ordinary(
            row.text or ""
        )


@settings(max_examples=500, deadline=None, database=None)
@given(st.text(" \n\t\r\x1c\x85\u00a0\u3000'slrev1٣.,-_漢か。😀é\u0301", max_size=40))
def test_chunking_at_safe_boundaries_preserves_token_ids(eager_cutter, library, text):
    assert "".join(eager_cutter.chunks(text)) == text
    assert eager_cutter.encode(text).tolist() == library.encode_ordinary(text)


@pytest.mark.parametrize("unit", [" ", "a", "漢"])
def test_long_text_without_chunk_boundary_round_trips(tokenizer, unit):
    text = unit * 1_100_000 + "x"
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_decode_returns_raw_bytes_or_null(spark, tokenizer):
    partial_char_ids = [tokenizer.ranks[b"\xf0"], tokenizer.ranks[b"\x9f"]]
    rows = [(partial_char_ids,), ([],), (None,), ([1, None],), ([10**6],), ([-1],)]
    decoded_df = byte_pairs.decode(
        spark.createDataFrame(rows, "token_ids array<int>"), tokenizer
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"\xf0\x9f",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, tokenizer):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT CAST(x'61ff62' AS STRING) AS text")
    assert (
        byte_pairs.decode(byte_pairs.encode(docs, tokenizer), tokenizer).first().decoded
        == "a\ufffdb".encode()
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        byte_pairs.decode(
            byte_pairs.encode(corpus.create_documents_df(spark, []), tokenizer),
            tokenizer,
        ).collect()
        == []
    )
