"""Build the suffix array of a collection of short strings column by column, using sequential file I/O.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). Step t inserts each string's suffix of
length t into the collection's Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array. Each step
streams the previous step's files into new ones, keeping only one chunk and one row per string in memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyheft.llm.tasks import resolve_file_system

# Sentinel byte that never occurs in UTF-8. In the BWT it marks suffixes that span a whole string.
_NO_SYMBOL = 255
_SYMBOLS = np.arange(_NO_SYMBOL + 1, dtype=np.uint8)


@dataclass(frozen=True)
class _Insertions:
    """One step's updates: suffixes of ``strings`` to insert at ``rows``, and new ``lcp`` values at ``lcp_rows``."""

    rows: np.ndarray
    strings: np.ndarray
    lcp_rows: np.ndarray
    lcp: np.ndarray


class _InsertionScanner:
    """Computes the next step's insertions from the chunks written by the current step.

    A suffix extended by its preceding symbol maps to the row given by that symbol's rank (LF mapping). Its LCP with
    the previous row is one plus the minimum LCP since the symbol's last occurrence, or zero if there is none.
    """

    def __init__(self, n_strings: int, max_lcp: int) -> None:
        self.n_strings, self.longest = n_strings, max_lcp
        self.seen = np.zeros(_NO_SYMBOL, np.int64)
        self.least_since = np.full(_NO_SYMBOL, -1, np.int64)
        self.found: list[np.ndarray] = []

    def add(
        self,
        bwt: np.ndarray,
        lcp: np.ndarray,
        is_new: np.ndarray,
        new_string_ids: np.ndarray,
    ) -> None:
        """Process the next chunk. ``new_string_ids`` holds the string id of each new row, in row order."""
        order = np.argsort(bwt, kind="stable")
        offsets = np.searchsorted(bwt, _SYMBOLS, sorter=order)
        present_symbols = np.flatnonzero(np.diff(offsets))
        is_extended = is_new.take(order[: offsets[_NO_SYMBOL]])
        # The LCP changes for an extended suffix and for its symbol's next occurrence, which may be in a later chunk.
        needs_update = is_extended.copy()
        needs_update[1:] |= is_extended[:-1]
        needs_update[offsets[present_symbols]] = True
        ranks = np.flatnonzero(needs_update)
        rows = order[ranks]
        symbols = bwt[rows]

        is_first = ranks == offsets[symbols]
        tail_starts = np.zeros(_NO_SYMBOL, np.int64)
        tail_starts[present_symbols] = order[offsets[present_symbols + 1] - 1] + 1
        padded_lcp = np.append(lcp, lcp.dtype.type(self.longest))
        min_lcp = _range_minima(
            padded_lcp, np.where(is_first, 0, order[ranks - 1] + 1), rows + 1
        )
        min_lcp[is_first] = np.minimum(
            min_lcp[is_first], self.least_since[present_symbols]
        )

        string_id_by_row = np.empty(len(bwt), np.int32)
        string_id_by_row[is_new] = new_string_ids
        string_ids = np.where(is_extended[ranks], string_id_by_row[rows], -1)
        self.found.append(
            np.array(
                [
                    symbols,
                    self.seen[symbols] + ranks - offsets[symbols],
                    min_lcp + 1,
                    string_ids,
                ]
            )
        )
        self.seen += np.diff(offsets)
        self.least_since[present_symbols] = self.longest
        self.least_since = np.minimum(
            self.least_since, _suffix_minima(padded_lcp, tail_starts)
        )

    def insertions(self) -> _Insertions:
        """Return the next step's insertions. Call this after all chunks have been added."""
        updates = np.hstack(self.found)
        symbols, ranks, lcp, string_ids = updates[
            :, np.argsort(updates[0].astype(np.uint8), kind="stable")
        ]
        rows = self.n_strings + (np.cumsum(self.seen) - self.seen)[symbols] + ranks
        return _Insertions(
            rows[string_ids >= 0],
            string_ids[string_ids >= 0],
            rows,
            np.minimum(lcp, self.longest),
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    # Process the ranges from right to left so that reduceat does not also scan the gaps between them.
    order = np.argsort(starts)[::-1]
    minima = np.empty(len(starts), np.int64)
    minima[order] = np.minimum.reduceat(
        values, np.column_stack([starts[order], ends[order]]).ravel()
    )[::2]
    return minima


def _suffix_minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    unique_starts, inverse = np.unique(starts, return_inverse=True)
    return np.minimum.accumulate(np.minimum.reduceat(values, unique_starts)[::-1])[
        ::-1
    ][inverse]


class StringCollection:
    """UTF-8 strings stored in a single byte array, with LCP values capped at ``max_lcp``."""

    def __init__(
        self, strings: Sequence[bytes], max_lcp: int, chunk_rows: int = 1 << 18
    ) -> None:
        self.text = np.frombuffer(b"".join(strings) + bytes([_NO_SYMBOL]), np.uint8)
        self.lengths = np.array([len(string) for string in strings], np.int64)
        self.ends = np.cumsum(self.lengths)
        self.longest = max_lcp
        self.lcp_type = np.min_scalar_type(max_lcp)
        self.chunk_rows = chunk_rows

    def transform(self, work_dir: str) -> tuple[np.ndarray, np.ndarray]:
        """Compute the BWT and the LCP array. The leading rows represent the empty suffixes, one per string.

        Intermediate files are written to a temporary subdirectory of ``work_dir`` that is deleted afterwards.
        """
        fs, base_dir = resolve_file_system(work_dir)
        temp_dir = f"{base_dir}/{uuid.uuid4().hex}"
        fs.create_dir(temp_dir)
        try:
            string_ids = np.arange(len(self.lengths))
            insertions, n_rows = (
                _Insertions(
                    string_ids, string_ids, string_ids, np.zeros_like(string_ids)
                ),
                0,
            )
            old_paths, old_bwt, old_lcp = [], pa.BufferReader(b""), pa.BufferReader(b"")
            for step in range(self.lengths.max() + 1):
                n_rows += len(insertions.rows)
                paths = [f"{temp_dir}/{step}.bwt", f"{temp_dir}/{step}.lcp"]
                new_bwt, new_lcp = map(fs.open_output_stream, paths)
                with old_bwt, old_lcp, new_bwt, new_lcp:
                    insertions = self._insert_column(
                        step, insertions, n_rows, (old_bwt, old_lcp), (new_bwt, new_lcp)
                    )
                for path in old_paths:
                    fs.delete_file(path)
                old_paths, (old_bwt, old_lcp) = paths, map(fs.open_input_stream, paths)
            with old_bwt, old_lcp:
                return _read_array(old_bwt, n_rows, np.dtype(np.uint8)), _read_array(
                    old_lcp, n_rows, self.lcp_type
                )
        finally:
            fs.delete_dir(temp_dir)

    def _insert_column(
        self, step: int, updates: _Insertions, n_rows: int, sources: tuple, sinks: tuple
    ) -> _Insertions:
        """Copy the BWT and LCP files, merging in one suffix per string, and return the next step's insertions."""
        has_more = self.lengths[updates.strings] > step
        symbols = self.text[
            np.where(has_more, self.ends[updates.strings] - step - 1, -1)
        ]
        scanner = _InsertionScanner(len(self.lengths), self.longest)
        for chunk_start in range(0, n_rows, self.chunk_rows):
            bounds = chunk_start, min(chunk_start + self.chunk_rows, n_rows)
            added = slice(*np.searchsorted(updates.rows, bounds))
            changed = slice(*np.searchsorted(updates.lcp_rows, bounds))
            is_old = np.ones(bounds[1] - chunk_start, bool)
            is_old[updates.rows[added] - chunk_start] = False
            bwt, lcp = chunk = np.empty(len(is_old), np.uint8), np.empty(
                len(is_old), self.lcp_type
            )
            for values, source in zip(chunk, sources, strict=True):
                values[is_old] = _read_array(
                    source, len(is_old) - (added.stop - added.start), values.dtype
                )
            bwt[updates.rows[added] - chunk_start] = symbols[added]
            lcp[updates.lcp_rows[changed] - chunk_start] = updates.lcp[changed]
            for values, sink in zip(chunk, sinks, strict=True):
                sink.write(values)
            scanner.add(bwt, lcp, ~is_old, updates.strings[added])
        return scanner.insertions()

    def suffix_array(self, bwt: np.ndarray) -> np.ndarray:
        """Return the text offset of each row's suffix by following the LF mapping for every string."""
        n_strings = len(self.lengths)
        next_row = np.empty(len(bwt), np.int32)
        next_row[np.argsort(bwt, kind="stable")] = np.arange(
            n_strings, n_strings + len(bwt), dtype=np.int32
        )
        starts = np.empty(len(bwt), np.int32)
        rows, positions = np.arange(n_strings), self.ends
        while len(rows):
            starts[rows] = positions
            has_more = bwt[rows] != _NO_SYMBOL
            rows = next_row[rows[has_more]]
            positions = positions[has_more] - 1
        return starts

    def repeated_ranges(
        self, work_dir: str
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the string id, start and end of each run of consecutive duplicated ``self.longest``-byte substrings."""
        bwt, lcp = self.transform(work_dir)
        matches_previous = lcp >= self.longest
        positions = np.sort(
            self.suffix_array(bwt)[
                matches_previous | np.append(matches_previous[1:], False)
            ]
        )
        string_ids = np.searchsorted(self.ends, positions, side="right")
        offsets = positions - (self.ends - self.lengths)[string_ids]
        # Add the string id so that a run cannot cross a string boundary.
        is_boundary = np.diff(positions + string_ids, prepend=-2, append=-2) != 1
        is_run_start = is_boundary[:-1]
        is_run_end = is_boundary[1:]
        return (
            string_ids[is_run_start],
            offsets[is_run_start],
            offsets[is_run_end] + self.longest,
        )


def _read_array(source: pa.NativeFile, count: int, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(source.read(count * dtype.itemsize), dtype)
