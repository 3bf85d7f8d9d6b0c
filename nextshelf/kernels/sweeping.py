"""Streaming top-k search for many queries over the shards of a catalogue."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextshelf.kernels.arrays import (
    top_k_per_group,
    rowwise_dot,
    group_row_indices,
    iter_slices,
    to_lists,
    to_matrix,
)
from nextshelf.kernels.cells import COSINE_MARGIN, CellIndex
from nextshelf.kernels.scoring import SCORES_IN_CACHE, ItemBlock


class _TopKAccumulator:
    """Buffers ``(row, items, scores, ...)`` entries, periodically pruning to each row's top ``k``.

    ``floors`` holds the minimum score an item needs to enter each query's top ``k``.
    """

    def __init__(self, queries: pa.Table, k: int):
        self._queries = queries["query"].combine_chunks()
        self._k = k
        self._entries: list[pa.RecordBatch] = []
        self._n_kept = self._n_added = 0
        self.floors = np.full(len(queries), -np.inf)

    def add(self, entries: pa.RecordBatch) -> None:
        self._entries.append(entries)
        self._n_added += len(entries)
        if 2 * self._n_added > self._n_kept:
            self._cut()

    def lists(self) -> Iterator[pa.RecordBatch]:
        if self._entries:
            counts = self._cut()
            top_k = self._entries[0].drop_columns("row")
            columns = {
                name: to_lists(top_k[name], counts) for name in top_k.column_names
            }
            results = pa.record_batch({"query": self._queries, **columns}).filter(
                counts > 0
            )
            yield from iter_slices(results, 1 + SCORES_IN_CACHE // self._k)

    def _cut(self) -> np.ndarray:
        entries = pa.concat_batches(self._entries)
        rows = entries["row"].to_numpy()
        scores = entries["scores"].to_numpy()
        top_k = top_k_per_group(rows, scores, np.asarray(entries["items"]), self._k)
        counts = np.bincount(rows[top_k], minlength=len(self.floors))
        is_full = counts == self._k
        self.floors[is_full] = scores[top_k[np.cumsum(counts)[is_full] - 1]]
        self._entries, self._n_kept, self._n_added = (
            [entries.take(top_k)],
            len(top_k),
            0,
        )
        return counts


def best_in_shards(
    queries: pa.Table, shards: Iterable[pa.Table], k: int
) -> Iterator[pa.RecordBatch]:
    """Return the top ``k`` items per query, equivalent to ``ItemBlock.best`` over all ``shards``.

    A score is bounded by the product of the two norms, so a query skips a shard if that bound is
    below its threshold. Pruning works best when the items with the largest norms come first.
    """
    accumulator = _TopKAccumulator(queries, k)
    norm_bounds = _vector_norms(queries) * (1 + COSINE_MARGIN)
    indexed_queries = queries.drop_columns("query").append_column(
        "query", [np.arange(len(queries))]
    )
    for shard in shards:
        can_skip = norm_bounds * _vector_norms(shard).max() < accumulator.floors
        if can_skip.all():
            continue
        active_queries = indexed_queries.append_column(
            "floor", [accumulator.floors]
        ).filter(~can_skip)
        results = pa.concat_batches(list(ItemBlock(shard).best(active_queries, k)))
        rows = results["query"].take(pc.list_parent_indices(results["items"]))
        entries = {name: results[name].flatten() for name in results.column_names[1:]}
        accumulator.add(pa.record_batch({"row": rows, **entries}))
    return accumulator.lists()


def best_in_cells(
    queries: pa.Table,
    shards: Iterable[pa.Table],
    k: int,
    cells: CellIndex,
    probes: int | None,
) -> Iterator[pa.RecordBatch]:
    """Return the top ``k`` items from each query's nearest cells.

    For non-zero queries, this is equivalent to ``ItemBlock.best_nearby`` over all ``shards``.
    """
    accumulator = _TopKAccumulator(queries, k)
    vectors = to_matrix(queries["vector"])
    batch_size = 8 * (1 + SCORES_IN_CACHE // (8 * len(cells.numbers)))
    batches = np.split(vectors, range(batch_size, len(vectors), batch_size))
    probe_bitmap = np.vstack(
        [np.packbits(cells.nearest(batch, probes, k), axis=0) for batch in batches]
    )
    for shard in shards:
        for item_indices in group_row_indices(shard["cell"]):
            cell_idx = np.searchsorted(
                cells.numbers, shard["cell"][item_indices[0]].as_py()
            )
            rows = np.flatnonzero(np.unpackbits(probe_bitmap[:, cell_idx]))
            cell = cells._replace(
                pivots=cells.pivots[[cell_idx]], angles=cells.angles[[cell_idx]]
            )
            rows = rows[
                cell.score_range(vectors[rows])[1][:, 0] >= accumulator.floors[rows]
            ]
            if len(rows):
                block = ItemBlock(shard.take(item_indices))
                for matched, items, scores in block.contenders(
                    vectors[rows], accumulator.floors[rows], k
                ):
                    entries = {"row": rows[matched], "items": items, "scores": scores}
                    accumulator.add(pa.record_batch(entries))
    return accumulator.lists()


def _vector_norms(table: pa.Table) -> np.ndarray:
    vectors = to_matrix(table["vector"])
    return np.sqrt(rowwise_dot(vectors, vectors))
