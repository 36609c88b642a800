"""Tests for URL rules and host reputation with hierarchical shrinkage (host, domain, suffix)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from skyheft.llm.host_reputation import (
    UrlRule,
    beta_quantile,
    filter_urls,
    compute_host_reputation,
)
from skyheft.llm.queries import URL_RULES
from tests.llm import corpus

PAGES = "page_id long, url string"
LABELS = "page_id long, label int"


def create_labelled_pages(spark, counts_by_host: dict[str, tuple[int, int]]):
    """Create synthetic pages and labels from (good, bad) counts per host, adding one unlabelled page per host."""
    rows = [
        (host, label)
        for host, (n_good, n_bad) in counts_by_host.items()
        for label in [1] * n_good + [0] * n_bad + [None]
    ]
    pages = spark.createDataFrame(
        [(page_id, f"https://{host}/p") for page_id, (host, _) in enumerate(rows)],
        PAGES,
    )
    return pages, spark.createDataFrame(
        [(page_id, label) for page_id, (_, label) in enumerate(rows)], LABELS
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.ORG/es/a?x=1": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15#top": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/25": ("example.org", "/en/25", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?to=/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "://com/de/x://y/z\n": ("com", "/de/x://y/z\n", "com/de/", "block"),
        "ftp://É.com/fr/"
        + "a" * 100_000: ("É.com", "/fr/" + "a" * 100_000, "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(
        [(page_id, url) for url in expected for page_id in (1, 1, None)], PAGES
    )
    labels = spark.createDataFrame([(None, 0), (1, None), (1, 0), (1, 1)], LABELS)
    rows = filter_urls(
        corpus.with_conflicting_columns(pages), labels, URL_RULES
    ).collect()
    assert len(rows) == 3 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    corpus.assert_columns_pass_through(rows)


def test_domain_prior_dominates_only_for_hosts_with_few_labels(spark, no_broadcast):
    counts_by_host = {f"h{n}.good{d}.net": (40, 2) for n in range(5) for d in range(4)}
    counts_by_host |= {f"h{n}.spam.co.uk": (2, 40) for n in range(5)}
    counts_by_host |= {
        "new.spam.co.uk": (0, 0),
        "unlucky.good0.net": (0, 1),
        "rogue.good1.net": (10, 30),
        "a.co.uk": (9, 0),
    }
    rules = [
        UrlRule("allow", "h0.spam.co.uk"),
        UrlRule("allow", "h1.good1.net"),
        UrlRule("block", "h1.good1.net"),
    ]
    rows_by_host = {
        row.host: row
        for row in filter_urls(
            *create_labelled_pages(spark, counts_by_host), rules
        ).collect()
    }
    blocked_hosts = {
        host for host, row in rows_by_host.items() if row.verdict == "block"
    }
    assert blocked_hosts == {
        "new.spam.co.uk",
        "rogue.good1.net",
        "h1.good1.net",
        *(f"h{n}.spam.co.uk" for n in range(1, 5)),
    }
    assert (
        rows_by_host["h0.good0.net"].bad_share
        < rows_by_host["unlucky.good0.net"].bad_share
        < 0.5
    )
    assert all(
        0 <= row.bad_share_bound < row.bad_share for row in rows_by_host.values()
    )


def test_groups_sites_by_registered_domain_and_ignores_duplicates(spark):
    pages, labels = create_labelled_pages(
        spark,
        {"me@a.shop.co.uk:8080": (1, 0), "a.shop.co.uk.": (0, 1), "10.0.0.1": (1, 0)},
    )
    rows = compute_host_reputation(pages.union(pages), labels.union(labels)).collect()
    assert set(
        corpus.to_multiset(rows, "site", "domain", "suffix", "pages", "bad")
    ) == {
        ("a.shop.co.uk", "shop.co.uk", "co.uk", 2, 1),
        ("10.0.0.1", "10.0.0.1", "", 1, 0),
    }


def test_beta_quantile_matches_empirical_quantile(spark):
    shape_params = [
        (1.0, 1.0),
        (0.3, 4.0),
        (4.0, 0.3),
        (2.0, 0.05),
        (12.0, 30.0),
        (3e8, 7e8),
        (1e-4, 2.0),
    ]
    df = spark.createDataFrame(shape_params, "a double, b double")
    for a, b, bound in df.withColumn(
        "bound", beta_quantile(col("a"), col("b"), 0.05)
    ).collect():
        assert bound == pytest.approx(
            np.quantile(np.random.default_rng(0).beta(a, b, 10**6), 0.05), abs=0.004
        )


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(*create_labelled_pages(spark, {})).collect() == []
