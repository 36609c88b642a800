"""Exact top-k search by inner product in a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skyheft.llm.tasks import concatenated_ranges

_SCORE_DECIMALS = 9
_SCORE_TOLERANCE = 2 * 10.0**-_SCORE_DECIMALS
# Tuning parameters: these affect performance but not results.
_INITIAL_SEGMENTS_PER_RESULT = (10, 200)
_LIGHT_SHARE = 0.02
_GRADES = 16
_MAX_POSTINGS_PER_BATCH = 1 << 19


class SparseMatrix(NamedTuple):
    """A sparse matrix in COO format, with one row per query and terms or vectors as columns."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, selector: np.ndarray) -> SparseMatrix:
        """Select entries by index array or boolean mask."""
        indices = np.flatnonzero(selector) if selector.dtype == bool else selector
        return SparseMatrix(*(field.take(indices) for field in self))


class BlockMaxIndex:
    """An inverted index of sparse non-negative vectors that stores each term's maximum weight per block."""

    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = 64,
    ) -> None:
        """Build the index from the entries ``(vector_ids[i], terms[i], weights[i])``."""
        self.norms = np.sqrt(
            np.bincount(vector_ids, np.square(weights, dtype=float), 1)
        )
        self._grade_terms(vector_ids, terms, weights, n_terms, block_size)
        order = np.argsort(vector_ids, kind="stable")
        self.entry_terms = _downcast(terms[order])
        self.entry_weights = weights[order]
        self.first_entry = np.append(0, np.cumsum(np.bincount(vector_ids)))

        order = np.lexsort((vector_ids, terms))
        self.vectors = _downcast(vector_ids[order])
        self.weights = weights[order]
        terms = terms[order]
        blocks = vector_ids[order] // block_size
        # A segment is the part of a term's posting list that falls within one block.
        starts = np.flatnonzero(
            np.diff(terms, prepend=np.int32(-1)) | np.diff(blocks, prepend=np.int32(-1))
        )
        self.starts = _downcast(np.append(starts, len(terms)))
        self.blocks = _downcast(blocks[starts])
        # Quantize the maxima to two bytes, rounding up so they remain upper bounds.
        self.unit = np.array([float(weights.max(initial=0) or 1) / 65_000])
        self.maxima = (
            np.maximum.reduceat(self.weights, starts) / self.unit + 1
        ).astype(np.uint16)
        self.first_segment = _downcast(
            np.searchsorted(terms[starts], np.arange(n_terms + 1))
        )

    def _grade_terms(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int,
    ) -> None:
        """Bucket terms into power-of-two grades by mean weight, and compute each vector's norm per grade."""
        means = np.bincount(terms, weights, n_terms) / np.maximum(
            np.bincount(terms, minlength=n_terms), 1
        )
        bin_edges = means.max(initial=0) / 2.0 ** np.arange(_GRADES - 1, 0, -1)
        self.grades = bin_edges.searchsorted(means).astype(np.uint8)
        n_cells = -(-len(self.norms) // block_size) * block_size * _GRADES
        flat_indices = np.multiply(vector_ids, _GRADES, dtype=np.intp)
        flat_indices += self.grades[terms]
        norms = np.sqrt(
            np.bincount(flat_indices, np.square(weights, dtype=float), n_cells)
        )
        # Compensate for float32 rounding so the norms remain upper bounds.
        self.grade_norms = (norms * (1 + 1e-6)).astype(np.float32)
        self.block_grade_norms = (
            self.grade_norms.reshape(-1, block_size, _GRADES).max(axis=1).ravel()
        )

    @classmethod
    def from_arrays(cls, arrays: dict[str, np.ndarray]) -> BlockMaxIndex:
        """Rebuild an index from its ``vars`` without copying the arrays."""
        index = cls.__new__(cls)
        vars(index).update(arrays)
        return index

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, excluded_id: int = -1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run ``search_shards`` for a single query against this index."""
        return search_shards(
            [(0, self)], [(terms, weights)], k, np.array([excluded_id])
        )[0]

    def segment_ranges(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's first segment and segment count."""
        return _get_ranges(self.first_segment, terms)

    def norms_by_grade(self, queries: SparseMatrix, n_queries: int) -> np.ndarray:
        """Compute the norm of each query's term weights per grade."""
        flat_indices = queries.rows * _GRADES + self.grades.take(queries.columns)
        return np.sqrt(
            np.bincount(flat_indices, queries.values**2, n_queries * _GRADES)
        ).reshape(-1, _GRADES)

    def most_added(self, pairs: SparseMatrix, query_norms: np.ndarray) -> np.ndarray:
        """Upper-bound the score contribution of terms with the given per-grade norms, per (query, vector) pair."""
        vector_norms = self.grade_norms.reshape(-1, _GRADES).take(pairs.columns, axis=0)
        return np.einsum("pg,pg->p", query_norms.take(pairs.rows, axis=0), vector_norms)

    def most_added_in_blocks(self, query_norms: np.ndarray) -> np.ndarray:
        """Upper-bound the score contribution of terms with the given per-grade norms, per (query, block) pair."""
        return query_norms @ self.block_grade_norms.reshape(-1, _GRADES).T

    def products_above(
        self, queries: SparseMatrix, thresholds: np.ndarray | None = None
    ) -> SparseMatrix:
        """Return the inner products that meet their (query, block) threshold, skipping blocks that cannot meet it."""
        starts, sizes = self.segment_ranges(queries.columns)
        segments = concatenated_ranges(starts, sizes)
        if thresholds is None:
            return self._products_in(
                SparseMatrix(
                    queries.rows.repeat(sizes), segments, queries.values.repeat(sizes)
                )
            )
        blocks = (queries.rows * thresholds.shape[1]).repeat(sizes)
        bounds = (queries.values * self.unit).repeat(sizes)
        blocks += self.blocks.take(segments)
        bounds *= self.maxima.take(segments)
        selected = np.flatnonzero(
            (np.bincount(blocks, bounds, thresholds.size) >= thresholds.ravel()).take(
                blocks
            )
        )
        counts = np.diff(selected.searchsorted(sizes.cumsum()), prepend=0)
        matches = SparseMatrix(
            queries.rows.repeat(counts),
            segments.take(selected),
            queries.values.repeat(counts),
        )
        return self._products_in(matches, thresholds.take(blocks.take(selected)))

    def _products_in(
        self, matches: SparseMatrix, thresholds: np.ndarray | None = None
    ) -> SparseMatrix:
        """Compute inner products over the matched segments, keeping those that meet their segment's threshold."""
        (starts, lengths), results = _get_ranges(self.starts, matches.columns), []
        slot_by_pair = np.empty(
            (matches.rows.max(initial=0) + 1) * len(self.norms), np.int32
        )
        for batch in _split_query_batches(matches.rows, lengths):
            sizes = lengths[batch]
            match_ids = np.arange(len(sizes)).repeat(sizes)
            positions = np.arange(len(match_ids), dtype=np.int32)
            postings = (starts[batch] + sizes - sizes.cumsum()).take(
                match_ids
            ) + positions
            rows = matches.rows[batch].take(match_ids)
            vector_ids = self.vectors.take(postings)
            # Accumulate each (query, vector) pair's score in the slot of one of its postings to avoid a sort.
            pair_keys = rows * len(self.norms) + vector_ids
            slot_by_pair[pair_keys] = positions
            slots = slot_by_pair.take(pair_keys)
            scores = np.bincount(
                slots,
                matches.values[batch].take(match_ids) * self.weights.take(postings),
                len(rows),
            )
            keep_mask = slots == positions
            if thresholds is not None:
                keep_mask &= scores >= thresholds[batch].take(match_ids)
            results.append(SparseMatrix(rows, vector_ids, scores).take(keep_mask))
        return _concat_matrices(results)

    def products_of(
        self, pairs: SparseMatrix, dense_queries: np.ndarray, term_columns: np.ndarray
    ) -> np.ndarray:
        """Compute the inner product of each (query, vector) pair over all terms."""
        (starts, lengths), scores = _get_ranges(
            self.first_entry, pairs.columns
        ), np.empty(len(pairs.rows))
        for batch in _split_query_batches(pairs.rows, lengths):
            batch_starts = starts[batch]
            sizes = lengths[batch]
            flat_indices = (pairs.rows[batch] * dense_queries.shape[1]).repeat(sizes)
            flat_indices += term_columns.take(
                _gather_ranges(self.entry_terms, batch_starts, sizes)
            )
            term_scores = dense_queries.take(flat_indices)
            term_scores *= _gather_ranges(self.entry_weights, batch_starts, sizes)
            scores[batch] = np.add.reduceat(term_scores, sizes.cumsum() - sizes)
        return scores.round(_SCORE_DECIMALS)


def search_shards(
    shards: list[tuple[int, BlockMaxIndex]],
    queries: list[tuple[np.ndarray, np.ndarray]],
    k: int,
    excluded: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the ids and scores of the top k vectors by positive inner product for each (terms, weights) query.

    Each shard is paired with the id of its first vector. Ties go to the lower id, and ``excluded`` holds one vector
    id per query to omit from its results.

    A query's highest-impact terms give a lower bound on its k-th best score. Its lowest-impact terms, which together
    cannot reach that bound, are non-essential and generate no candidates (MaxScore; Turtle and Flood, 1995). Blocks
    whose upper bounds are too low are also pruned. The remaining candidates are scored on all terms. A term's impact
    decreases with its segment count.

    The contribution of non-essential terms is bounded per grade. This is much tighter than using the full norms,
    since a term with a low weight in the query also has a low weight in most vectors.
    """
    if not shards:
        return [(np.empty(0, np.intp), np.empty(0))] * len(queries)
    n = len(queries)
    max_norm = max(index.norms.max() for _, index in shards)
    sorted_queries, suffix_bounds = [], []
    for row, (terms, weights) in enumerate(queries):
        impact = weights**2 / (shards[0][1].segment_ranges(terms)[1] + 1)
        sorted_queries.append(
            SparseMatrix(np.full(len(terms), row), terms.astype(np.intp), weights).take(
                (-impact).argsort()
            )
        )
        # Cauchy-Schwarz upper bound on the combined contribution of a term and all lower-impact terms.
        suffix_bounds.append(
            max_norm * np.sqrt((sorted_queries[-1].values[::-1] ** 2).cumsum())[::-1]
        )
    all_terms = _concat_matrices(sorted_queries)

    def find_candidates(
        mask: np.ndarray, thresholds: list[np.ndarray | None]
    ) -> tuple[list[SparseMatrix], np.ndarray]:
        selected_terms = all_terms.take(mask)
        candidates = []
        for (offset, index), shard_thresholds in zip(shards, thresholds, strict=True):
            pairs = index.products_above(selected_terms, shard_thresholds)
            candidates.append(
                pairs.take(offset + pairs.columns != excluded[pairs.rows])
                if (excluded >= offset).any()
                else pairs
            )
        return candidates, _kth_largest(_concat_matrices(candidates), k, n)

    _, sizes = shards[0][1].segment_ranges(all_terms.columns)
    prior_segments = sizes.cumsum() - sizes
    prior_segments -= prior_segments[
        all_terms.rows.searchsorted(np.arange(n))[all_terms.rows]
    ]
    min_scores = np.zeros(n)
    for budget in _INITIAL_SEGMENTS_PER_RESULT:
        if not min_scores.all():
            min_scores += find_candidates(
                (prior_segments < budget * k) & (min_scores == 0)[all_terms.rows],
                [None] * len(shards),
            )[1]
    # Limit non-essential terms to a small fraction of a similar vector's score, or too many candidates would remain.
    max_scores = max_norm * np.sqrt(np.bincount(all_terms.rows, all_terms.values**2, n))
    cutoffs = (
        np.minimum(min_scores, np.sqrt(_LIGHT_SHARE * min_scores * max_scores))
        - _SCORE_TOLERANCE
    )
    is_nonessential = np.concatenate(suffix_bounds) < cutoffs[all_terms.rows]
    nonessential = all_terms.take(is_nonessential)
    query_norms = [index.norms_by_grade(nonessential, n) for _, index in shards]
    slack = (
        max_norm
        * np.sqrt(np.bincount(nonessential.rows, nonessential.values**2, n))[:, None]
    )
    block_bounds = (
        index.most_added_in_blocks(norms)
        for (_, index), norms in zip(shards, query_norms, strict=True)
    )
    candidates, kth_scores = find_candidates(
        ~is_nonessential,
        [
            (min_scores - _SCORE_TOLERANCE)[:, None] - np.minimum(bound, slack)
            for bound in block_bounds
        ],
    )
    thresholds = np.maximum(min_scores, kth_scores) - _SCORE_TOLERANCE

    term_columns = np.zeros(
        len(shards[0][1].first_segment), np.min_scalar_type(len(all_terms.rows))
    )
    term_columns[all_terms.columns] = np.arange(1, len(all_terms.rows) + 1)
    dense = np.zeros((n, len(all_terms.rows) + 1))
    scored = []
    dense[all_terms.rows, term_columns[all_terms.columns]] = all_terms.values
    for (offset, index), pairs, norms in zip(
        shards, candidates, query_norms, strict=True
    ):
        viable = pairs.take(
            pairs.values + index.most_added(pairs, norms) >= thresholds[pairs.rows]
        )
        scored.append(
            SparseMatrix(
                viable.rows,
                offset + viable.columns,
                index.products_of(viable, dense, term_columns),
            )
        )
    results = _concat_matrices(scored)
    results = results.take(np.lexsort((results.columns, -results.values, results.rows)))
    query_ranges = pairwise(results.rows.searchsorted(np.arange(n + 1)).tolist())
    return [
        (results.columns[start:end][:k], results.values[start:end][:k])
        for start, end in query_ranges
    ]


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _get_ranges(
    offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = offsets.take(indices).astype(np.intp)
    return starts, offsets[1:].take(indices).astype(np.intp) - starts


def _gather_ranges(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Concatenate the given ranges of ``values``, copying whole ranges rather than individual elements."""
    return (
        pa.LargeListViewArray.from_arrays(starts, lengths, pa.array(values))
        .flatten()
        .to_numpy()
    )


def _concat_matrices(matrices: list[SparseMatrix]) -> SparseMatrix:
    empty = np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0)
    return SparseMatrix(*map(np.concatenate, zip(empty, *matrices, strict=True)))


def _split_query_batches(rows: np.ndarray, lengths: np.ndarray) -> list[slice]:
    """Return a single batch for all queries, or one batch per query if their postings exceed the limit."""
    if lengths.sum() <= _MAX_POSTINGS_PER_BATCH:
        return [slice(None)]
    return [
        slice(*bounds)
        for bounds in pairwise([0, *np.flatnonzero(np.diff(rows)) + 1, len(rows)])
    ]


def _kth_largest(matrix: SparseMatrix, k: int, n_rows: int) -> np.ndarray:
    """Return each row's k-th largest value, or zero for rows with fewer than k entries."""
    offsets = np.arange(n_rows) * 2 * matrix.values.max(initial=0)
    sorted_values = np.sort(offsets[matrix.rows] + matrix.values)
    counts = np.bincount(matrix.rows, minlength=n_rows)
    kth_values = np.zeros(n_rows)
    has_k_entries = counts >= k
    kth_values[has_k_entries] = (
        sorted_values[counts.cumsum()[has_k_entries] - k] - offsets[has_k_entries]
    )
    return kth_values
