"""Train and evaluate regression trees on binned features. Each random forest task trains trees one at a time.

``bins`` has shape (features, flights), with one byte per element.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_LEAF = -1

# Sizes are in flights. Histograms are built one node at a time for large nodes, and in batches that fit in the
# CPU cache for the rest. Within a batch, a node's histograms use as much memory as ``_NODE_COST`` flights.
_LARGE_NODE = 800
_RUN_SIZE = 6000
_NODE_COST = 64

# Approximate number of (tree, flight) pairs traversed per batch.
_TRAVERSAL_BATCH_SIZE = 16_000

# Batches of (weight sums, residual sums), each with one row per bin and one column per (node, candidate feature).
_Histograms = Iterator[tuple[np.ndarray, np.ndarray]]


class Tree(NamedTuple):
    """A regression tree stored as arrays of nodes in level order.

    A flight goes to the left child ``links`` if its bin is at most ``cuts``, and to ``links + 1`` otherwise.
    A leaf has no split feature, and its link is an index into ``values``.
    """

    inputs: np.ndarray
    cuts: np.ndarray
    links: np.ndarray
    values: np.ndarray
    depth: int


def train_tree(
    bins: np.ndarray,
    labels: np.ndarray,
    seed: list[int],
    sample_share: float,
    min_node_size: int,
    max_depth: int,
    by_flight: np.ndarray | None = None,
) -> tuple[Tree, np.ndarray]:
    """Train a tree on a bootstrap sample and return it with each feature's reduction in squared error.

    ``by_flight`` is ``bins`` flattened in flight-major order. Pass it to avoid making that copy for every tree.
    """
    by_flight = bins.T.ravel() if by_flight is None else by_flight
    rng, (n_features, n_rows) = np.random.default_rng(seed), bins.shape
    rows, draw_counts = np.unique(
        rng.integers(n_rows, size=math.ceil(sample_share * n_rows)), return_counts=True
    )
    levels = []
    importances = np.zeros(n_features)
    n_nodes = 0
    n_leaves = 0
    # Flights stay sorted by node, and ``counts`` holds the number of flights in each node of the current level.
    weights = draw_counts.astype(float)
    counts = np.array([len(rows)])
    while len(rows):
        nodes = np.arange(len(counts)).repeat(counts)
        offsets = counts.cumsum() - counts
        y = labels.take(rows)
        sizes = np.add.reduceat(weights, offsets)
        means = np.bincount(nodes, weights * y) / sizes
        is_impure = np.minimum.reduceat(y, offsets) != np.maximum.reduceat(y, offsets)
        can_split = is_impure & (sizes >= 2 * min_node_size) & (len(levels) < max_depth)

        features = np.full(len(sizes), _LEAF)
        thresholds = np.zeros(len(sizes), np.uint8)
        if can_split.any():
            tried = _smallest_k_indices(
                rng.random((can_split.sum(), n_features)),
                math.ceil(math.sqrt(n_features)),
            )
            residuals = weights * (y - means.repeat(counts))
            gains = np.zeros(len(sizes))
            for mask, build_histograms, table, starts in (
                (
                    can_split & (counts >= _LARGE_NODE),
                    _build_large_node_histograms,
                    bins,
                    rows,
                ),
                (
                    can_split & (counts < _LARGE_NODE),
                    _build_small_node_histograms,
                    by_flight,
                    rows * n_features,
                ),
            ):
                if mask.any():
                    row_mask = mask.repeat(counts)
                    candidates = tried[mask[can_split]]
                    histograms = build_histograms(
                        table,
                        starts[row_mask],
                        weights[row_mask],
                        residuals[row_mask],
                        counts[mask],
                        candidates,
                    )
                    features[mask], thresholds[mask], gains[mask] = _find_best_splits(
                        histograms, candidates, min_node_size
                    )
            importances += np.bincount(
                features[gains > 0], gains[gains > 0], n_features
            )

        is_split = features != _LEAF
        n_nodes = n_nodes + len(sizes)
        left_children = 2 * (is_split.cumsum() - 1)
        links = np.where(
            is_split, n_nodes + left_children, n_leaves + (~is_split).cumsum() - 1
        )
        levels.append(
            (
                features.astype(np.int16),
                thresholds,
                links.astype(np.int32),
                means[~is_split],
            )
        )
        n_leaves += (~is_split).sum()
        row_mask = is_split.repeat(counts)
        counts = counts[is_split]
        rows, weights = rows[row_mask], weights[row_mask]
        goes_right = by_flight.take(
            rows * n_features + features[is_split].repeat(counts)
        ) > thresholds[is_split].repeat(counts)
        nodes = left_children[is_split].repeat(counts) + goes_right
        order = nodes.astype(np.min_scalar_type(2 * len(counts))).argsort(kind="stable")
        rows = rows.take(order)
        weights = weights.take(order)
        counts = np.bincount(nodes)
    return (
        Tree(*map(np.concatenate, zip(*levels, strict=True)), len(levels) - 1),
        importances,
    )


def _smallest_k_indices(draws: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of each row's ``count`` smallest uniform draws, in ascending order of value.

    Only draws below a cutoff are sorted, unless a row has too few of them.
    """
    n_rows, width = draws.shape
    low_indices = np.flatnonzero(draws < 2 * count / width)
    rows = low_indices // width
    low_counts = np.bincount(rows, minlength=n_rows)
    offsets = low_counts.cumsum() - low_counts
    packed = np.ones((n_rows, max(low_counts.max(), count)))
    packed[np.arange(packed.shape[1]) < low_counts[:, None]] = draws.take(low_indices)
    indices = np.empty((n_rows, count), np.intp)
    has_enough = low_counts >= count
    indices[has_enough] = (low_indices - rows * width).take(
        packed[has_enough].argsort()[:, :count] + offsets[has_enough, None]
    )
    indices[~has_enough] = draws[~has_enough].argsort()[:, :count]
    return indices


def _build_large_node_histograms(
    bins: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray,
    residuals: np.ndarray,
    counts: np.ndarray,
    tried: np.ndarray,
) -> _Histograms:
    """Build histograms for large nodes, scanning one feature at a time.

    Weights and residuals are packed into complex numbers so that both are summed in one pass.
    """
    histograms = np.zeros((*tried.shape, 256), complex)
    packed = weights + 1j * residuals
    for node, (start, end) in enumerate(pairwise([0, *counts.cumsum().tolist()])):
        for histogram, feature in zip(
            histograms[node], tried[node].tolist(), strict=True
        ):
            np.add.at(
                histogram,
                bins[feature].take(rows[start:end]).astype(np.intp),
                packed[start:end],
            )
    by_bin = histograms.reshape(tried.size, -1).T
    trimmed = by_bin[: np.flatnonzero(by_bin.real.any(axis=1))[-1] + 1]
    yield trimmed.real.astype(np.int32, "C"), trimmed.imag.copy()


def _build_small_node_histograms(
    by_flight: np.ndarray,
    starts: np.ndarray,
    weights: np.ndarray,
    residuals: np.ndarray,
    counts: np.ndarray,
    tried: np.ndarray,
) -> _Histograms:
    """Build histograms for batches of small nodes, reading all of a flight's candidate features together.

    ``starts`` holds each flight's offset into ``by_flight``.
    """
    (n_nodes, n_candidates), offsets = tried.shape, np.append(0, counts.cumsum())
    weights = weights.astype(
        np.int16 if weights.max() * counts.max() < 2**15 else np.int32
    )
    _, batch_starts = np.unique(
        (offsets[:-1] + _NODE_COST * np.arange(n_nodes)) // _RUN_SIZE, return_index=True
    )
    for start, end in pairwise([*batch_starts.tolist(), n_nodes]):
        batch = slice(offsets[start], offsets[end])
        repeats = counts[start:end]
        n_pairs = (end - start) * n_candidates
        indices = tried[start:end].repeat(repeats, axis=0)
        indices += starts[batch, None]
        batch_bins = by_flight.take(indices)
        pairs = (
            np.arange(n_pairs, dtype=np.int32)
            .reshape(-1, n_candidates)
            .repeat(repeats, axis=0)
        )
        np.add(pairs, np.multiply(batch_bins, n_pairs, dtype=np.int32), out=indices)
        n_cells = (int(batch_bins.max()) + 1) * n_pairs
        weight_sums = np.zeros(n_cells, weights.dtype)
        residual_sums = np.zeros(n_cells)
        for totals, values in ((weight_sums, weights), (residual_sums, residuals)):
            np.add.at(totals, indices.ravel(), values[batch].repeat(n_candidates))
        yield weight_sums.reshape(-1, n_pairs), residual_sums.reshape(-1, n_pairs)


def _find_best_splits(
    histograms: _Histograms, tried: np.ndarray, min_node_size: int
) -> tuple[np.ndarray, ...]:
    """Return each node's best feature among ``tried``, its threshold and the reduction in squared error."""
    results = [
        _find_best_thresholds(*batch, tried.shape[1], max(min_node_size, 1))
        for batch in histograms
    ]
    best, thresholds, gains = map(np.concatenate, zip(*results, strict=True))
    return (
        np.where(gains > 0, tried[np.arange(len(tried)), best], _LEAF),
        np.where(gains > 0, thresholds, 0),
        gains,
    )


def _find_best_thresholds(
    counts: np.ndarray, sums: np.ndarray, n_candidates: int, min_node_size: int
) -> tuple[np.ndarray, ...]:
    """Return the best candidate's index, threshold and gain for each node in a batch of histograms.

    Most nodes are small and leave most bins empty, so only valid splits after a non-empty bin are scored.
    """
    is_nonempty, n_pairs = counts > 0, counts.shape[1]
    n_left = _cumsum_in_place(counts)
    sums = _cumsum_in_place(sums)
    indices = np.flatnonzero(
        is_nonempty & (n_left >= min_node_size) & (n_left <= n_left[-1] - min_node_size)
    )
    thresholds = indices // n_pairs
    sizes = n_left[-1].astype(float)
    pairs = indices - thresholds * n_pairs
    n_left = n_left.take(indices).astype(float)
    sums = sums.take(indices)
    scores = sums * (sums / (n_left * (sizes.take(pairs) - n_left)))
    max_scores = np.zeros(n_pairs)
    np.maximum.at(max_scores, pairs, scores)
    max_indices = np.flatnonzero(scores == max_scores.take(pairs))
    best_thresholds = np.full(n_pairs, len(counts))
    np.minimum.at(
        best_thresholds, pairs.take(max_indices), thresholds.take(max_indices)
    )
    gains = np.fmax(max_scores * sizes, 0)
    best_candidates = gains.reshape(-1, n_candidates).argmax(1)
    best_pairs = np.arange(0, n_pairs, n_candidates) + best_candidates
    return best_candidates, best_thresholds.take(best_pairs), gains.take(best_pairs)


def _cumsum_in_place(table: np.ndarray) -> np.ndarray:
    """Compute the cumulative sum along axis 0 in place.

    For wide arrays, adding whole rows is several times faster than ``cumsum``.
    """
    if table.shape[1] < 256:
        return table.cumsum(0, out=table)
    for previous_row, row in pairwise(table):
        row += previous_row
    return table


def concatenate_trees(trees: Sequence[Tree]) -> tuple[Tree, np.ndarray]:
    """Concatenate the trees' nodes into one ``Tree`` and return it with the index of each root."""
    features, thresholds, links, values, depths = zip(*trees, strict=True)
    roots, leaf_offsets = (
        np.cumsum([0, *map(len, arrays[:-1])], dtype=np.int32)
        for arrays in (features, values)
    )
    per_tree = zip(features, links, leaf_offsets, roots, strict=True)
    links = [
        tree_links + np.where(tree_features == _LEAF, leaf, root)
        for tree_features, tree_links, leaf, root in per_tree
    ]
    return (
        Tree(*map(np.concatenate, (features, thresholds, links, values)), max(depths)),
        roots,
    )


def predict_tree(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """Return the tree's prediction for each flight."""
    return _descend(tree, np.zeros(1, np.intp), bins)


def predict_per_tree(
    forest: Tree, roots: np.ndarray, bins: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the predictions of each tree in a concatenated forest.

    With few flights, many trees are traversed at once to keep small batches cheap.
    """
    n_trees = max(_TRAVERSAL_BATCH_SIZE // bins.shape[1], 1)
    for start in range(0, len(roots), n_trees):
        yield from _descend(forest, roots[start : start + n_trees], bins).reshape(
            -1, bins.shape[1]
        )


def _descend(tree: Tree, roots: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Traverse from each root and return the leaf values, ordered by root and then by flight."""
    n_rows = bins.shape[1]
    rows, nodes = np.tile(np.arange(n_rows), len(roots)), roots.repeat(n_rows)
    indices, predictions = np.arange(len(rows)), np.empty(len(rows))
    while len(rows):
        features, links = tree.inputs.take(nodes), tree.links.take(nodes)
        if (is_leaf := features == _LEAF).any():
            finished, active = np.flatnonzero(is_leaf), np.flatnonzero(~is_leaf)
            predictions[indices.take(finished)] = tree.values.take(links.take(finished))
            indices, rows, nodes, features, links = (
                arr.take(active) for arr in (indices, rows, nodes, features, links)
            )
        nodes = np.add(
            links,
            bins.take(features.astype(np.intp) * n_rows + rows) > tree.cuts.take(nodes),
            dtype=np.intp,
        )
    return predictions
