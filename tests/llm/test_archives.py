"""Tests for WARC archive round trips and the global ordering of the capture index."""

from __future__ import annotations

import base64
import gzip
import hashlib
import heapq
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from skyheft.llm.capture_index import (
    build_capture_histories,
    loser_tree_merge,
    merge_runs,
    write_sorted_runs,
    url_key,
)
from skyheft.llm.warc import ArchiveSettings, read_archives, write_archives
from tests.llm import corpus

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic pages. Some deliberately imitate WARC syntax.
EDGE_CASE_PAGES = [
    (1, "http://a.example/x", "<p>same</p>"),
    (7, "http://b.example/y", "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "http://é.example/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n😀\x00"),
    (5, "http://a.example/twice", "twice"),
    (5, "http://a.example/twice", "twice"),
    (6, "no url", corpus.generate_text(1, 100_000)),
]


def collect_capture_histories(folder, **options):
    return build_capture_histories(
        merge_runs(write_sorted_runs(read_archives(folder)), **options)
    ).collect()


def test_edge_case_pages_round_trip_and_duplicates_refer_to_max_id(spark, folder):
    pages = corpus.with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_PAGES, PAGES_SCHEMA)
    )
    write_archives(pages, folder, ArchiveSettings(archive_bytes=500))
    revisits = {1: 7, None: 7, 2: 3}

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if page_id in revisits else "response",
            revisits.get(page_id),
        )

    rows = collect_capture_histories(folder)
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert corpus.to_multiset(rows, *columns) == Counter(
        build_expected_row(page_id, html) for page_id, _, html in EDGE_CASE_PAGES
    )
    assert corpus.to_multiset(
        read_archives(folder).collect(), "page_id", "payload"
    ) == Counter(
        (page_id, None if page_id in revisits else html.encode())
        for page_id, _, html in EDGE_CASE_PAGES
    )
    for row in rows:
        gzip_member = Path(folder.path, row.archive).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert gzip.decompress(gzip_member).startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )


def test_small_payloads_skip_deduplication_and_unlisted_files_are_ignored(
    spark, folder
):
    write_archives(
        spark.createDataFrame(EDGE_CASE_PAGES[:5], PAGES_SCHEMA),
        folder,
        ArchiveSettings(min_revisit_bytes=5),
    )
    archive = next(Path(folder.path).glob("*.warc.gz"))
    archive.with_name("left-by-a-lost-task.warc.gz").write_bytes(archive.read_bytes())
    record_types = corpus.to_multiset(
        read_archives(folder).collect(), "page_id", "record_type"
    )
    assert record_types == Counter(
        [
            (1, "revisit"),
            (None, "revisit"),
            (7, "response"),
            (2, "response"),
            (3, "response"),
        ]
    )

    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(PythonException, match="ends inside the record"):
        read_archives(folder).collect()


def test_histories_are_ordered_across_shards_with_skewed_urls(
    spark, folder, no_broadcast
):
    rng = random.Random(5)
    start = datetime(2024, 1, 1, tzinfo=UTC)
    urls = ["http://www.hot.example/"] * 20 + [
        f"https://s{n % 7}.example/{n}" for n in range(40)
    ]
    pages = [
        (n, rng.choice(urls), str(n % 50), start + timedelta(hours=rng.randrange(99)))
        for n in range(900)
    ]
    write_archives(
        spark.createDataFrame(pages, f"{PAGES_SCHEMA}, fetched_at timestamp"), folder
    )
    rows = sorted(
        collect_capture_histories(folder, captures_per_shard=100),
        key=lambda row: (row.shard, row.position),
    )

    assert [row.rank for row in rows] == list(range(900))
    assert [(row.url_key, row.timestamp) for row in rows] == sorted(
        (row.url_key, row.timestamp) for row in rows
    )
    assert {row.page_id: row.timestamp for row in rows} == {
        n: f"{fetched_at:%Y%m%d%H%M%S}" for n, _, _, fetched_at in pages
    }
    hot_key_rows = [row for row in rows if row.url_key == "example,hot)/"]
    assert [(row.capture_number, row.n_captures) for row in hot_key_rows] == [
        (n + 1, len(hot_key_rows)) for n in range(len(hot_key_rows))
    ]
    assert len({row.shard for row in hot_key_rows}) > 2


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "http://www.Example.org:80/A?z=1&b=2#c": "org,example)/a?b=2&z=1",
        "https://me@example.org:8443": "org,example:8443)/",
        "about:blank": "about:blank",
        None: "",
    }
    urls = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls.select("url", url_key(col("url"))).collect()) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 9) | st.integers(0, 9).map(float)).map(sorted),
        max_size=11,
    )
)
def test_loser_tree_merge_is_sorted_and_stable(runs):
    assert list(map(repr, loser_tree_merge(runs))) == list(
        map(repr, heapq.merge(*runs))
    )


def test_empty_input_produces_empty_index(spark, folder):
    write_archives(spark.createDataFrame([], PAGES_SCHEMA), folder)
    assert collect_capture_histories(folder) == []
