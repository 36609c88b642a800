"""Helpers for the operators that run NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import Any
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 * 1024 * 1024
_WHITESPACE_PATTERN = re.compile(rb"\s")


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_MAX_BATCH_BYTES))


class _PickledByValue:
    def __init__(self, model: Any) -> None:
        self.pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self.pickled,)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size together with its code. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a shared storage path or URI to an Arrow file system and the path within it."""
    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(
            parts.path if parts.scheme else path
        )
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@="))


def read_file_bytes(path: str) -> pa.Buffer:
    """Read a file from shared storage. Locally mounted files are memory-mapped so workers on a host share one copy."""
    file_system, fs_path = resolve_file_system(path)
    with (
        pa.memory_map(fs_path)
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file(fs_path)
    ) as file:
        return file.read_buffer()


def open_output_file(path: str) -> pa.NativeFile:
    """Open a file on shared storage for writing, creating its parent directory if needed."""
    file_system, fs_path = resolve_file_system(path)
    file_system.create_dir(fs_path.rpartition("/")[0])
    return file_system.open_output_stream(fs_path)


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start, ..., start + length - 1`` of every range into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(rows: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow list array with one list per input array."""
    offsets = np.cumsum([0, *map(len, rows)])
    values = (
        np.concatenate(rows).astype(dtype, copy=False) if rows else np.empty(0, dtype)
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes. The array must not contain nulls."""
    return texts.cast(pa.large_binary()).to_pylist()


def iter_word_blocks(text: bytes, block_bytes: int = 1 << 18) -> Iterator[list[bytes]]:
    """Split text on ASCII whitespace, yielding the words in blocks of about ``block_bytes`` bytes."""
    start = 0
    while start < len(text):
        whitespace_match = _WHITESPACE_PATTERN.search(text, start + block_bytes)
        end = whitespace_match.end() if whitespace_match else len(text)
        if words := text[start:end].split():
            yield words
        start = end


def dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace and return the words' row indices, their dictionary codes, and the dictionary."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    encoded = words.filter(is_non_empty).dictionary_encode()
    return (
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )
