"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, size

from skyheft.llm.expressions import sanitized_text, with_struct_fields
from skyheft.llm.tasks import limit_batch_bytes, to_list_array, share

# Pre-tokenization pattern: English contractions, then runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A pre-token always ends where whitespace follows non-whitespace, and where punctuation follows a letter or digit.
# SPLIT_PATTERN has no lookbehind and only looks ahead from whitespace, so splitting there preserves all pre-tokens.
_SAFE_BOUNDARY = regex.compile(r"(?<=\S)[ \t-\r]|(?<=[0-9A-Za-zぁ-ゖ一-龥])\p{P}")
_PIECE = regex.compile(SPLIT_PATTERN)


class Tokenizer:
    """A BPE tokenizer loaded from a rank file. Special tokens are treated as ordinary text.

    Long texts are encoded in chunks of about ``chunk_chars`` characters, which does not affect the token ids.
    """

    def __init__(self, rank_file: str, chunk_chars: int = 32_768) -> None:
        entries = (
            line.split()
            for line in Path(rank_file).read_bytes().splitlines()
            if line.strip()
        )
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.chunk_chars = chunk_chars
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_encodings": {}}

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
            )
        return self._encodings[pattern]

    def chunks(self, text: str) -> Iterator[str]:
        """Split the text at the first safe boundary after every ``chunk_chars`` characters."""
        start = 0
        while boundary := _SAFE_BOUNDARY.search(text, start + self.chunk_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def encode(self, text: str) -> np.ndarray:
        """Encode a text into token ids."""
        return np.concatenate(
            [self._encode_chunk(chunk) for chunk in self.chunks(text)]
        )

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self.chunk_chars:
            return self._encoding(SPLIT_PATTERN).encode_to_numpy(
                chunk, disallowed_special=()
            )
        # A very long run, such as a million spaces, would overflow the stack in tiktoken's pre-tokenizer.
        no_split = self._encoding(r"(?s).+")
        pieces = _PIECE.finditer(chunk)
        return np.fromiter(
            (rank for piece in pieces for rank in no_split.encode_ordinary(piece[0])),
            np.uint32,
        )

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode token ids into bytes, or return None if any id is out of vocabulary."""
        try:
            return self._encoding(SPLIT_PATTERN).decode_bytes(ids.tolist())
        except (KeyError, OverflowError):
            return None


def encode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each full text, without a shuffle. Null or empty text has no tokens."""
    limit_batch_bytes(docs_df.sparkSession)
    shared_tokenizer = share(docs_df.sparkSession, tokenizer)

    @arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        return to_list_array(
            [shared_tokenizer.value.encode(text) for text in texts.to_pylist()],
            np.int32,
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every Python UDF that reads the ids.
    encoded_df = docs_df.withColumn(
        "token_ids", encode_batch.asNondeterministic()(sanitized_text())
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``decoded``, the raw bytes of ``token_ids``. A slice of ids may end inside a multi-byte character.

    The result is null if the array is null or contains a null or unknown id.
    """
    limit_batch_bytes(encoded_df.sparkSession)
    shared_tokenizer = share(encoded_df.sparkSession, tokenizer)

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        rows = (row.values for row in id_lists)
        raw = [
            (
                None
                if ids is None or ids.null_count
                else shared_tokenizer.value.decode(ids.to_numpy())
            )
            for ids in rows
        ]
        return pa.array(raw, pa.binary())

    return encoded_df.withColumn("decoded", decode_batch("token_ids"))


def encode_and_verify(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add the ``encode`` columns plus ``round_trips``, which is true if the ids decode to the text's bytes.

    A single UDF does both steps, so each task needs one Python worker; chaining ``encode`` and ``decode`` needs two.
    """
    limit_batch_bytes(docs_df.sparkSession)
    shared_tokenizer = share(docs_df.sparkSession, tokenizer)

    @arrow_udf("token_ids array<int>, n_tokens long, round_trips boolean")
    def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
        rows = [
            (shared_tokenizer.value.encode(text), text.encode())
            for text in texts.to_pylist()
        ]
        fields = {
            "token_ids": to_list_array([ids for ids, _ in rows], np.int32),
            "n_tokens": pa.array([len(ids) for ids, _ in rows], pa.int64()),
            "round_trips": pa.array(
                [shared_tokenizer.value.decode(ids) == raw for ids, raw in rows],
                pa.bool_(),
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    return with_struct_fields(docs_df, encode_and_verify_batch(sanitized_text()))
