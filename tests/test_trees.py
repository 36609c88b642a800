"""Tests for individual regression trees, including comparison with an exhaustive split search."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pytest

from skyheft.modelling import trees
from skyheft.modelling.trees import train_tree, predict_tree


@pytest.mark.parametrize("seed", range(3))
def test_splits_minimize_squared_error_and_leaves_predict_mean(seed):
    rng = np.random.default_rng(seed)
    bins = rng.integers(0, 12, (2, 300), np.uint8)
    labels = 1e5 + 50.0 * bins[0] + bins[1] ** 2 + rng.normal(size=300)
    tree, gains = train_tree(
        bins, labels, [seed, 1], sample_share=0.7, min_node_size=5, max_depth=30
    )
    in_bag = np.random.default_rng([seed, 1]).integers(300, size=210)
    predictions = predict_tree(tree, bins)

    def sum_squared_errors(*subsets: np.ndarray) -> float:
        return sum(len(rows) * labels[rows].var() for rows in subsets)

    def split_rows(
        rows: np.ndarray, feature: int, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            rows[bins[feature, rows] <= threshold],
            rows[bins[feature, rows] > threshold],
        )

    nodes = [(0, in_bag)]
    for node, rows in nodes:
        splits = (
            split_rows(rows, feature, threshold)
            for feature in range(2)
            for threshold in range(12)
        )
        errors = [
            sum_squared_errors(*children)
            for children in splits
            if min(map(len, children)) >= 5
        ]
        if tree.inputs[node] < 0:
            assert not errors and predictions[rows] == pytest.approx(
                labels[rows].mean(), rel=1e-12
            )
        else:
            children = split_rows(rows, tree.inputs[node], tree.cuts[node])
            assert min(map(len, children)) >= 5 and sum_squared_errors(
                *children
            ) == pytest.approx(min(errors))
            nodes += enumerate(children, tree.links[node])
    assert len(nodes) == len(tree.inputs) > 30
    assert gains.sum() == pytest.approx(
        sum_squared_errors(in_bag) - ((labels - predictions)[in_bag] ** 2).sum()
    )


def test_constant_labels_produce_single_leaf():
    bins = np.arange(200, dtype=np.uint8).reshape(2, 100)
    tree, gains = train_tree(
        bins, np.full(100, 0.1), [1], sample_share=0.7, min_node_size=5, max_depth=30
    )
    assert (
        tree.depth == 0
        and not gains.any()
        and predict_tree(tree, bins) == pytest.approx(0.1)
    )


@pytest.mark.parametrize(
    ("large_node", "run_size"), [(1, 6000), (50, 200), (10**6, 1), (10**6, 10**6)]
)
def test_tree_is_independent_of_node_batching(monkeypatch, large_node, run_size):
    rng = np.random.default_rng(5)
    bins = rng.integers(0, 256, (30, 2000), np.uint8)
    labels = 50.0 * bins[0] + bins[1] + rng.normal(size=2000)
    expected_tree, expected_gains = train_tree(
        bins, labels, [1], sample_share=0.7, min_node_size=5, max_depth=30
    )
    monkeypatch.setattr(trees, "_LARGE_NODE", large_node)
    monkeypatch.setattr(trees, "_RUN_SIZE", run_size)
    tree, gains = train_tree(bins, labels, [1], 0.7, 5, 30, by_flight=bins.T.ravel())
    np.testing.assert_equal([*tree, gains], [*expected_tree, expected_gains])


@pytest.mark.parametrize(("inputs", "tried"), [(1, 1), (2, 2), (30, 2), (294, 18)])
def test_smallest_k_indices_matches_full_argsort(inputs, tried):
    random_keys = np.random.default_rng(3).random((5000, inputs))
    np.testing.assert_array_equal(
        trees._smallest_k_indices(random_keys, tried), random_keys.argsort()[:, :tried]
    )


@pytest.mark.parametrize(
    ("n_flights", "n_descents"), [(1, 1), (100, 1), (3000, 3), (20_000, 12)]
)
def test_small_inputs_batch_tree_traversals_without_changing_predictions(
    monkeypatch, n_flights, n_descents
):
    rng = np.random.default_rng(2)
    train_bins, test_bins = (
        rng.integers(0, 64, (9, count), np.uint8) for count in (400, n_flights)
    )
    labels = 50.0 * train_bins[0] + rng.normal(size=400)
    forest = [
        train_tree(train_bins, labels, [depth], 0.7, 5, max_depth=depth)[0]
        for depth in range(12)
    ]
    expected = [predict_tree(tree, test_bins) for tree in forest]
    descend_spy = Mock(wraps=trees._descend)
    monkeypatch.setattr(trees, "_descend", descend_spy)
    np.testing.assert_array_equal(
        list(trees.predict_per_tree(*trees.concatenate_trees(forest), test_bins)),
        expected,
    )
    assert descend_spy.call_count == n_descents


def test_small_node_supports_bootstrap_counts_exceeding_16_bits():
    bins = np.array([[0, 1]], np.uint8)
    labels = np.array([10.0, 20.0])
    tree, _ = train_tree(
        bins, labels, [1], sample_share=40_000, min_node_size=5, max_depth=30
    )
    assert predict_tree(tree, bins).tolist() == [10, 20]
