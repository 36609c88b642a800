"""Tests that column-wise suffix array construction and exact substring deduplication match brute force."""

from __future__ import annotations

import os
import random
from collections import Counter

import pyarrow as pa
import pytest

from skyheft.llm.collection_bwt import StringCollection
from skyheft.llm.repeated_text import (
    RepeatSettings,
    _search_collections,
    mark_repeats,
    strip_repeats,
)
from tests.llm import brute_force, corpus


@pytest.mark.parametrize("seed", range(25))
def test_bwt_lcp_and_suffix_array_match_sorted_suffixes(tmp_path, seed):
    rng = random.Random(seed)
    alphabet = rng.choice([b"a", b"ab", b"\x00abc\xf4"])
    strings = [
        bytes(rng.choices(alphabet, k=rng.randint(0, 14)))
        for _ in range(rng.randint(1, 9))
    ]
    max_lcp = rng.choice([3, 255, 300])
    collection = StringCollection(strings, max_lcp, chunk_rows=rng.choice([1, 7, 1000]))
    bwt, lcp = collection.transform(str(tmp_path))

    suffixes = sorted(
        (text[offset:], string_idx, offset)
        for string_idx, text in enumerate(strings)
        for offset in range(len(text) + 1)
    )
    prefix_lengths = [
        len(os.path.commonprefix([previous[0], current[0]]))
        for previous, current in zip(suffixes, suffixes[1:])
    ]
    assert bwt.tolist() == [
        strings[string_idx][offset - 1] if offset else 255
        for _, string_idx, offset in suffixes
    ]
    assert lcp.tolist() == [0, *(min(length, max_lcp) for length in prefix_lengths)]
    assert collection.suffix_array(bwt).tolist() == [
        len(b"".join(strings[:string_idx])) + offset
        for _, string_idx, offset in suffixes
    ]
    assert not list(tmp_path.iterdir())


def assert_matches_brute_force(docs, settings):
    rows = mark_repeats(docs, settings).collect()
    assert corpus.to_multiset(rows, "doc_id", "text") == corpus.to_multiset(
        docs.collect(), "doc_id", "text"
    )
    for row, spans in zip(
        rows,
        brute_force.find_repeated_spans([row.text for row in rows], settings.min_bytes),
    ):
        assert tuple(map(tuple, row.removed_spans)) == spans
        assert row.kept_bytes == brute_force.remove_spans(row.text, spans)
    return rows


def test_repeated_passages_overlaps_and_edge_cases_match_brute_force(spark):
    passage = corpus.generate_text(1, 80)
    long_text = corpus.make_edge_case_documents()[-1][1]
    at_threshold, below_threshold = (
        random.Random(size).randbytes(size).hex()[:size] for size in (200, 199)
    )
    texts = [
        f"{corpus.generate_text(n, 50)} {passage} {corpus.generate_text(-n - 99, 50)}"
        for n in range(2, 8)
    ]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        at_threshold[:100],
        at_threshold[100:],
    ]
    texts += [
        "x" * 200,
        "y" * 201,
        "ab" * 400,
        f"{corpus.generate_text(9, 60)}|{corpus.generate_text(9, 60)}",
    ]
    texts += [long_text[60_000:66_000], "z" * 150_000]
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(
            spark, list(enumerate(texts)) + corpus.make_edge_case_documents()
        )
    )
    corpus.assert_columns_pass_through(
        assert_matches_brute_force(docs, RepeatSettings())
    )


def test_skewed_anchors_and_small_collections_match_brute_force(spark, no_broadcast):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("abé", [5, 5, 1], k=rng.randint(0, 70))) for _ in range(120)
    ]
    settings = RepeatSettings(min_bytes=12, collection_bytes=500, max_variants=12)
    assert_matches_brute_force(
        corpus.create_documents_df(spark, list(enumerate(texts + texts[:5]))), settings
    )


def test_strip_repeats_keeps_valid_utf8_and_drops_emptied_rows(spark):
    # The two accented characters share their first UTF-8 byte, so the repeated span ends mid-character.
    shared_text = "0123456789abcdef"
    rows = [
        (1, f"A{shared_text}é one"),
        (2, f"B{shared_text}è two"),
        (3, shared_text),
        (4, None),
        (5, ""),
        (None, "left alone"),
    ]
    docs = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    stripped_df = strip_repeats(docs, RepeatSettings(min_bytes=16))
    assert stripped_df.columns == docs.columns
    expected = [(1, "A one"), (2, "B two"), *rows[3:]]
    assert corpus.to_multiset(stripped_df.collect(), "doc_id", "text") == Counter(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_repeats(corpus.create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("window", [1, 2, 7, 200])
def test_search_finds_all_repeated_windows_with_bounded_bwt_columns(
    tmp_path, monkeypatch, window
):
    rng = random.Random(window)
    half_window = window // 2
    rows = []
    column_counts = []
    passage = bytes(
        rng.sample(range(48, 123), 75) + rng.choices(range(48, 123), k=225)
    )[: window + half_window]
    for fragment_id in range(12):
        content, lead = bytearray(passage), rng.randint(half_window // 2, half_window)
        if half_window:
            content[rng.choice([*range(half_window), *range(-half_window, 0)])] = (
                fragment_id
            )
        row = {
            "key": bytes([fragment_id]),
            "start": 0,
            "anchor": 1,
            "copies": 1,
            "lead": lead,
        }
        rows.append(row | {"content": bytes(content[half_window - lead :])})

    def spy_transform(
        collection, work_dir, original_transform=StringCollection.transform
    ):
        column_counts.append(collection.lengths.max())
        return original_transform(collection, work_dir)

    monkeypatch.setattr(StringCollection, "transform", spy_transform)
    result_batches = _search_collections(
        [pa.RecordBatch.from_pylist(rows)],
        RepeatSettings(window, work_dir=str(tmp_path)),
    )
    spans = pa.Table.from_batches(result_batches).to_pylist()
    windows = {
        (row["key"], offset): row["content"][offset : offset + window]
        for row in rows
        for offset in range(len(row["content"]) - window + 1)
    }
    counts = Counter(windows.values())
    repeated_positions = {
        (span["key"], offset)
        for span in spans
        for offset in range(span["start"], span["end"] - window + 1)
    }
    assert repeated_positions == {
        position for position, content in windows.items() if counts[content] > 1
    }
    assert max(column_counts) < 32
