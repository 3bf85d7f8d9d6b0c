"""Conversions between Arrow list columns and flat NumPy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Return one flattened list per entry along the first axis."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix[0].size))


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_value_length(lists).fill_null(0), dtype=np.int64)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def group_row_indices(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Return the row indices for each distinct value."""
    codes = (
        pa.chunked_array(column).combine_chunks().dictionary_encode().indices.to_numpy()
    )
    return np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )


def top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, tiebreak: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top ``k`` scores, ordered by group, then descending score.

    A fast sort on a composite key of group and score orders most rows; only ties need an exact sort.
    """
    if len(groups) == 0:
        return np.arange(0)
    sort_key = groups - scores / (4 * np.abs(scores).max() or 1)
    order = np.argsort(sort_key)
    equals_next = np.diff(sort_key[order]) == 0
    is_tied = np.r_[equals_next, False] | np.r_[False, equals_next]
    tied_rows = order[is_tied]
    order[is_tied] = tied_rows[
        np.lexsort((tiebreak[tied_rows], -scores[tied_rows], groups[tied_rows]))
    ]
    sizes = np.bincount(groups - groups.min())
    return order[concat_ranges(start_offsets(sizes), np.minimum(sizes, k))]


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products. Unlike a matrix product, equal rows always give equal results."""
    return np.einsum("ij,ij->i", left, right)


def normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms. Zero rows are unchanged."""
    norms = np.linalg.norm(matrix, axis=1)
    return matrix / np.where(norms > 0, norms, 1)[:, None], norms


def serialize_batches(
    batches: list[pa.RecordBatch], compression: str | None = None
) -> pa.BinaryArray:
    """Serialize all rows into one Arrow IPC value, so they pass through a join without conversion."""
    stream = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression)
    with pa.ipc.new_stream(stream, batches[0].schema, options=options) as writer:
        writer.write_batch(pa.concat_batches(batches))
    return pa.array([stream.getvalue().to_pybytes()])


def deserialize_table(value: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(value.as_py()).read_all()


def iter_slices(table: pa.Table | pa.RecordBatch, size: int):
    return (table.slice(start, size) for start in range(0, table.num_rows, size))
