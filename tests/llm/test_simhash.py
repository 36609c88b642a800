"""Tests that SimHash fingerprints, the trie join and connected components match an all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from skyheft.llm.components import connected_components
from skyheft.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
    with_component_labels,
)
from skyheft.llm.trie_join import self_join_tries
from tests.llm import brute_force, corpus


def generate_clustered_values(seed: int, count: int) -> list[int]:
    """Generate sorted, distinct 64-bit values that form chains and clusters at small Hamming distances."""
    rng = random.Random(seed)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    while len(values) < count:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return sorted(set(values))


@pytest.mark.parametrize("max_distance", [0, 1, 4, 7])
def test_trie_join_components_match_brute_force(max_distance):
    tries = [generate_clustered_values(seed, 250) for seed in (1, 2)]
    values = np.array(tries[0] + tries[1], np.uint64)
    roots = values[
        self_join_tries(values, np.array([0, len(tries[0]), len(values)]), max_distance)
    ].tolist()
    components_by_trie = [
        brute_force.find_connected_components(trie, max_distance) for trie in tries
    ]
    assert roots == [
        min(components[value])
        for trie, components in zip(tries, components_by_trie)
        for value in trie
    ]


def test_splitting_oversized_buckets_preserves_components(spark, no_broadcast):
    values = generate_clustered_values(3, 400)
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    components = {}
    for row in with_component_labels(df, SimHashSettings(max_bucket=16)).collect():
        components.setdefault(row.group, set()).add(row.fingerprint % 2**64)
    assert set(map(frozenset, components.values())) == set(
        brute_force.find_connected_components(values, 4).values()
    )


def test_connected_components_maps_long_chain_to_minimum_node(spark):
    nodes = random.Random(4).sample(range(-500, 500), 200)
    edges = [*zip(nodes, nodes[1:]), (900, 901), (901, 900), (950, 950)]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == {node: min(nodes) for node in nodes if node != min(nodes)} | {
        901: 900
    }


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (10 * n + n_edits, corpus.generate_text(n, 900) + " edit" * n_edits)
        for n in range(5)
        for n_edits in range(4)
    ]
    extra_docs = [
        (100, "One two"),
        (101, "one\tTWO "),
        (102, "a b c d e"),
        (None, corpus.generate_text(0, 900)),
    ]
    return near_duplicates + extra_docs + corpus.make_edge_case_documents()


def test_assigns_fingerprint_and_minimum_doc_id_in_component(spark, rows):
    fingerprints = [brute_force.fingerprint(text) for _, text in rows]
    components = brute_force.find_connected_components(fingerprints, 4)
    expected = Counter()
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other_fingerprint in zip(rows, fingerprints)
            if other_fingerprint in components[fingerprint]
        ]
        expected[
            doc_id,
            f"{fingerprint:016x}",
            min(set(member_ids) - {None}, default=None),
            len(member_ids),
        ] += 1
    result_rows = find_near_duplicates(
        corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    ).collect()
    assert (
        corpus.to_multiset(
            result_rows, "doc_id", "fingerprint", "component_id", "component_size"
        )
        == expected
    )
    assert any(len(component) > 1 for component in components.values())


def test_drop_near_duplicates_keeps_one_row_per_component(spark, rows):
    docs = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    deduplicated = deduplicated.collect()
    components = brute_force.find_connected_components(
        [brute_force.fingerprint(text) for _, text in rows], 4
    )
    assert Counter(
        components[brute_force.fingerprint(row.text)] for row in deduplicated
    ) == Counter(set(components.values()))
    assert {0, 100, 9001, 9005} <= {row.doc_id for row in deduplicated}
    corpus.assert_columns_pass_through(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(corpus.create_documents_df(spark, [])).collect() == []
