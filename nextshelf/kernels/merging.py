"""Merge each query's partial top-k results from multiple tiles."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from nextshelf.kernels.arrays import top_k_per_group, list_lengths, to_lists


def merge_top_k(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Reduce ``(query, items, scores)`` rows, sorted by query, to each query's top ``k``.

    Only the last query's merged list is buffered between batches, however many partial results it has.
    """
    pending = []
    for batch in batches:
        merged = _merge_batch(pa.concat_batches([*pending, batch]), k)
        if len(merged) > 1:
            yield merged[:-1]
        pending = [merged[-1:]]
    yield from pending


def _merge_batch(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    queries = batch["query"].dictionary_encode()
    query_codes = np.repeat(queries.indices.to_numpy(), list_lengths(batch["items"]))
    items = batch["items"].flatten()
    scores = batch["scores"].flatten().to_numpy()
    top_indices = top_k_per_group(query_codes, scores, np.asarray(items), k)
    lengths = np.bincount(query_codes[top_indices], minlength=len(queries.dictionary))
    lists = (
        to_lists(column.flatten().take(top_indices), lengths)
        for column in batch.columns[1:]
    )
    return pa.record_batch([queries.dictionary, *lists], schema=batch.schema)
