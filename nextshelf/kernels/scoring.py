"""Inner products of a batch of queries with one block of items.

A fast single-precision matrix product prefilters the block. Candidates within its error bound are
rescored in double precision and in a fixed order. Results are therefore exact, and identical
vectors get identical scores regardless of which task scores them.
"""

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from nextshelf.kernels.arrays import (
    top_k_per_group,
    list_lengths,
    concat_ranges,
    rowwise_dot,
    iter_slices,
    start_offsets,
    to_lists,
    to_matrix,
    normalize_rows,
)
from nextshelf.kernels.cells import CellIndex

# Batch sizes that keep a task's arrays in memory and its inner loops in the CPU cache.
SCORES_PER_BATCH = 1 << 21
SCORES_IN_CACHE = 1 << 16
QUERIES_PER_BATCH = 96
RESCORE_BATCH_SIZE = 1 << 11

Queries = pa.Table | pa.RecordBatch


class ItemBlock:
    """A block of ``(item, vector)`` rows, sorted by id so that ties can be broken by position.

    If the items have a ``tag`` column, results include a ``tags`` list.
    """

    def __init__(self, items: pa.Table):
        self.table = items.sort_by("item")
        self.ids = self.table["item"].combine_chunks()
        self.id_values = self.ids.to_numpy(zero_copy_only=False)
        self.vectors = to_matrix(self.table["vector"])
        self.size, self.rank = self.vectors.shape
        self.scale = np.linalg.norm(self.vectors, axis=1).max() or 1.0
        self.screen = (self.vectors / self.scale).astype(np.float32)
        self._trimmed: dict[int, ItemBlock] = {}
        self._runs: dict[int, np.ndarray] = {}

    @cached_property
    def copies(self) -> tuple[np.ndarray, np.ndarray]:
        """Item positions grouped by identical vector, ascending per group, and the group sizes."""
        checksums = (self.vectors * np.log(np.arange(self.rank) + 2)).sum(axis=1)
        order = np.argsort(checksums, kind="stable")
        is_boundary = np.diff(self.vectors[order], axis=0).any(axis=1)
        return order, np.diff(np.flatnonzero(np.r_[True, is_boundary, True]))

    def slack(self, dtype: type) -> float:
        """Return the rounding error bound for comparing two approximate scores of unit vectors."""
        return 2 * (self.rank + 4) * float(np.finfo(dtype).eps)

    def best(self, queries: Queries, k: int) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` items for each ``(query, vector)`` row.

        The optional ``seen`` column lists items to exclude, and the optional ``floor`` column
        gives a score threshold below which items may be pruned.
        """
        for batch in iter_slices(
            queries, max(QUERIES_PER_BATCH, SCORES_IN_CACHE // self.size)
        ):
            max_seen = (
                list_lengths(batch["seen"]).max() if "seen" in batch.column_names else 0
            )
            yield self._with_few_copies(k + int(max_seen))._best_by_runs(batch, k)

    def best_nearby(
        self, queries: Queries, k: int, cells: CellIndex, probes: int | None
    ) -> Iterator[pa.RecordBatch]:
        """Like ``best``, but score only the items whose ``cell`` is among a query's nearest."""
        return self._with_few_copies(k)._best_by_cells(queries, k, cells, probes)

    def contenders(
        self, vectors: np.ndarray, min_scores: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """Yield query rows, item ids and scores for the top ``k`` items that meet ``min_scores``.

        Results are unsorted and may include a few extra candidates. This suits blocks too small
        to split into runs.
        """
        block = self._with_few_copies(k)
        tolerance = self.slack(np.float32)
        unit_vectors, norms = _normalize_vectors(vectors)
        thresholds = (
            min_scores / (np.where(norms > 0, norms, 1) * block.scale) - tolerance
        )
        thresholds = np.clip(thresholds, -2, 2).astype(np.float32)
        batch_size = max(QUERIES_PER_BATCH, SCORES_IN_CACHE // block.size)
        for start in range(0, len(vectors), batch_size):
            approx_scores = unit_vectors[start : start + batch_size] @ block.screen.T
            mask = approx_scores >= thresholds[start : start + batch_size, None]
            if np.count_nonzero(mask) > k * len(approx_scores):
                mask &= (
                    approx_scores
                    >= _kth_highest(approx_scores.copy(), k)[:, None] - tolerance
                )
            rows, positions = _nonzero_indices(mask)
            if len(rows):
                rows += start
                yield rows, block.ids.take(positions), block._exact_scores(
                    vectors, rows, positions
                )

    def _with_few_copies(self, min_copies: int) -> "ItemBlock":
        """Drop excess duplicate vectors, keeping at least the ``min_copies`` lowest ids of each."""
        (order, sizes), max_copies = self.copies, 1 << min_copies.bit_length()
        if sizes.max() <= max_copies:
            return self
        if max_copies not in self._trimmed:
            positions = order[
                concat_ranges(start_offsets(sizes), np.minimum(sizes, max_copies))
            ]
            self._trimmed[max_copies] = ItemBlock(self.table.take(positions))
        return self._trimmed[max_copies]

    def _best_by_runs(self, batch: Queries, k: int) -> pa.RecordBatch:
        """Find the top ``k`` items, pruning by the maximum score of each run of consecutive items.

        The k-th highest maximum is a safe threshold because at least ``k`` items meet it.
        """
        run_size = max(1, math.isqrt(self.size // (4 * k)))
        if run_size not in self._runs:
            padded = np.pad(self.screen, ((0, -self.size % run_size), (0, 0)), "edge")
            self._runs[run_size] = padded.reshape(-1, run_size, self.rank)
        runs = self._runs[run_size]
        vectors = to_matrix(batch["vector"])
        unit_vectors, norms = _normalize_vectors(vectors)
        seen_rows, seen_positions = self._seen(batch)

        run_maxima = _max_score_per_run(runs, unit_vectors)
        # A zero query scores all items equally, so rank the runs with the lowest ids first.
        run_maxima[norms == 0] = -np.arange(len(runs))
        unseen_maxima = run_maxima.copy()
        unseen_maxima[seen_rows, seen_positions // run_size] = -np.inf
        thresholds = _kth_highest(unseen_maxima, k)
        if "floor" in batch.column_names:
            min_scores = np.asarray(batch["floor"]) / (
                np.where(norms > 0, norms, 1) * self.scale
            )
            thresholds = np.where(
                norms > 0, np.maximum(thresholds, min_scores), thresholds
            )

        rows, positions = _items_meeting_threshold(
            thresholds - self.slack(np.float32), run_maxima, runs, unit_vectors
        )
        pair_keys = rows * self.size + positions
        seen_keys = seen_rows * self.size + seen_positions
        is_valid = (positions < self.size) & np.isin(pair_keys, seen_keys, invert=True)
        return self._lists(batch, vectors, rows[is_valid], positions[is_valid], k)

    def _best_by_cells(
        self, queries: Queries, k: int, cells: CellIndex, probes: int | None
    ) -> Iterator[pa.RecordBatch]:
        """Concatenate approximate scores from each query's probed cells and find the top ``k``."""
        item_cells = np.searchsorted(cells.numbers, self.table["cell"].to_numpy())
        cell_sizes = np.bincount(item_cells, minlength=len(cells.numbers))
        cell_order = np.argsort(item_cells, kind="stable").astype(np.int32)
        cell_positions = np.split(cell_order, np.cumsum(cell_sizes)[:-1])
        cell_matrices = [
            self.screen[positions].T.copy() for positions in cell_positions
        ]
        max_candidates = np.sort(cell_sizes)[::-1][:probes].sum() + k
        for batch in iter_slices(queries, 1 + 2 * SCORES_PER_BATCH // max_candidates):
            vectors = to_matrix(batch["vector"])
            unit_vectors, norms = _normalize_vectors(vectors)
            probe_mask = cells.nearest(vectors, probes, k)
            end_offsets = np.cumsum(probe_mask * cell_sizes, axis=1)
            approx_scores = np.full(
                (len(batch), end_offsets[:, -1].max()), -np.inf, dtype=np.float32
            )
            positions = np.empty(approx_scores.shape, dtype=np.int32)
            for cell in np.flatnonzero(probe_mask.any(axis=0)):
                rows = np.flatnonzero(probe_mask[:, cell])
                size = cell_sizes[cell]
                indices = rows, end_offsets[rows, cell] - size
                _sliding_windows(approx_scores, size)[indices] = (
                    unit_vectors[rows] @ cell_matrices[cell]
                )
                _sliding_windows(positions, size)[indices] = cell_positions[cell]
            first_positions = np.arange(approx_scores.shape[1])
            approx_scores[norms == 0], positions[norms == 0] = (
                -first_positions,
                first_positions,
            )
            thresholds = _kth_highest(approx_scores.copy(), k) - self.slack(np.float32)
            rows, indices = _nonzero_indices(approx_scores >= thresholds[:, None])
            yield self._lists(batch, vectors, rows, positions[rows, indices], k)

    def _seen(self, batch: Queries) -> tuple[np.ndarray, np.ndarray]:
        if "seen" not in batch.column_names:
            return np.arange(0), np.arange(0)
        rows = np.repeat(np.arange(len(batch)), list_lengths(batch["seen"]))
        ids = np.asarray(pc.list_flatten(batch["seen"]))
        positions = np.searchsorted(self.id_values, ids)
        in_block = self.id_values.take(positions, mode="clip") == ids
        return rows[in_block], positions[in_block]

    def _exact_scores(
        self, vectors: np.ndarray, rows: np.ndarray, positions: np.ndarray
    ):
        scores = np.empty(len(rows))
        for start in range(0, len(rows), RESCORE_BATCH_SIZE):
            batch_slice = slice(start, start + RESCORE_BATCH_SIZE)
            item_vectors = self.vectors.take(positions[batch_slice], axis=0)
            scores[batch_slice] = rowwise_dot(
                vectors.take(rows[batch_slice], axis=0), item_vectors
            )
        return scores

    def _lists(
        self, batch: Queries, vectors, rows, positions, k: int
    ) -> pa.RecordBatch:
        scores = self._exact_scores(vectors, rows, positions)
        top_k = top_k_per_group(rows, scores, positions, k)
        counts = np.bincount(rows[top_k], minlength=len(batch))
        columns = {
            "query": pa.chunked_array(batch["query"]).combine_chunks(),
            "items": to_lists(self.ids.take(positions[top_k]), counts),
            "scores": to_lists(scores[top_k], counts),
        }
        if "tag" in self.table.column_names:
            columns["tags"] = to_lists(
                self.table["tag"].take(positions[top_k]).combine_chunks(), counts
            )
        return (
            pa.record_batch(columns)
            if counts.all()
            else pa.record_batch(columns).filter(counts > 0)
        )


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unit_vectors, norms = normalize_rows(vectors)
    return unit_vectors.astype(np.float32), norms


def _max_score_per_run(runs: np.ndarray, unit_vectors: np.ndarray) -> np.ndarray:
    """Return each query's maximum approximate score in each run of items."""
    batch_size = 1 + SCORES_IN_CACHE // len(unit_vectors)
    run_maxima = []
    for start in range(0, len(runs), batch_size):
        first, *rest = runs[start : start + batch_size].transpose(1, 2, 0)
        run_maxima.append(unit_vectors @ first)
        for item_vectors in rest:
            np.maximum(run_maxima[-1], unit_vectors @ item_vectors, out=run_maxima[-1])
    return np.hstack(run_maxima)


def _items_meeting_threshold(
    thresholds: np.ndarray,
    run_maxima: np.ndarray,
    runs: np.ndarray,
    unit_vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return query rows and item positions whose approximate score meets the query's threshold."""
    _, run_size, rank = runs.shape
    rows, candidate_runs = _nonzero_indices(run_maxima >= thresholds[:, None])
    runs_per_query = np.split(
        candidate_runs, np.searchsorted(rows, range(1, len(thresholds)))
    )
    masks = [
        runs.take(run_indices, axis=0).reshape(-1, rank) @ unit_vector >= threshold
        for run_indices, unit_vector, threshold in zip(
            runs_per_query, unit_vectors, thresholds
        )
    ]
    indices, offsets = _nonzero_indices(np.concatenate(masks).reshape(-1, run_size))
    return rows[indices], candidate_runs[indices] * run_size + offsets


def _kth_highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the k-th highest score per row, partitioning ``scores`` in place.

    Rows with fewer than ``k`` finite scores get the lowest finite float32 value.
    """
    lowest = np.full(len(scores), np.finfo(np.float32).min)
    if scores.shape[1] < k:
        return lowest
    scores.partition(-k, axis=1)
    return np.maximum(scores[:, -k], lowest)


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _sliding_windows(matrix: np.ndarray, length: int) -> np.ndarray:
    """Return a writable view where ``[row, start]`` is ``matrix[row, start : start + length]``."""
    return sliding_window_view(matrix, length, axis=1, writeable=True)
