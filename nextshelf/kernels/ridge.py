"""Batched ridge regression.

An id's ratings are aggregated into its *moments*: the sum of ``z z^T``, where ``z`` is the vector of
the partner (the other side of the user-book pair) followed by the rating. Moments are additive, so
different tasks can compute partial aggregates for the same id.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from nextshelf.kernels.arrays import from_matrix, rowwise_dot, start_offsets, to_matrix

PAIRS_PER_BATCH = 1 << 13
IDS_PER_BATCH = 1 << 9

Moments = Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]


class _VectorLookup:
    """Vector lookup for a dictionary-encoded id column, populated one shard at a time.

    Row ``places[n]`` of ``vectors`` belongs to the ``n``-th id and has one extra trailing element.
    """

    def __init__(self, ids: pa.ChunkedArray, rank: int):
        ids = ids.combine_chunks()
        self._wanted = pd.Index(ids.dictionary.to_numpy(zero_copy_only=False))
        self.places = ids.indices.to_numpy()
        self.vectors = np.zeros((len(self._wanted), rank + 1))
        self.is_found = np.zeros(len(self._wanted), bool)

    def add(self, shard: pa.Table) -> None:
        indices = self._wanted.get_indexer(shard.column(0).to_numpy())
        matched_rows = np.flatnonzero(indices >= 0)
        values = np.asarray(pc.list_flatten(shard["features"])).reshape(len(shard), -1)
        self.vectors[indices[matched_rows], :-1] = values.take(matched_rows, axis=0)
        self.is_found[indices[matched_rows]] = True


def arranged(pairs: pa.Table) -> pa.Table:
    """Group a block by id and dictionary-encode its partners for reuse by ``moments_from_shards``."""
    codes = pairs["id"].combine_chunks().dictionary_encode().indices.to_numpy()
    pairs = pairs.combine_chunks().take(np.argsort(codes))
    partners = pairs["partner"].dictionary_encode()
    return pairs.drop_columns("partner").append_column("partner", partners)


def moments_from_shards(
    pairs: pa.Table, shards: Iterable[pa.Table], rank: int
) -> Moments:
    """Like ``moments_by_id`` for an ``arranged`` block, retaining only the vectors it references."""
    partners = _VectorLookup(pairs["partner"], rank)
    for shard in shards:
        partners.add(shard)
    return _compute_moments(pairs, partners.places, partners.vectors)


def errors_from_shards(
    ratings: pa.Table, shards: Iterable[pa.Table], rank: int
) -> Iterator[pa.RecordBatch]:
    """Yield the count and total squared error of ``ratings`` with both vectors in ``shards``."""
    keys = "user_id", "book_id"
    lookups = {
        key: _VectorLookup(ratings[key].dictionary_encode(), rank) for key in keys
    }
    for shard in shards:
        lookups[shard.column_names[0]].add(shard)
    users, books = lookups.values()
    scored_rows = np.flatnonzero(
        users.is_found[users.places] & books.is_found[books.places]
    )
    labels = ratings["rating"].to_numpy()
    squared_error = 0.0
    for rows in np.split(
        scored_rows, range(PAIRS_PER_BATCH, len(scored_rows), PAIRS_PER_BATCH)
    ):
        predictions = rowwise_dot(
            *(lookup.vectors[lookup.places[rows]] for lookup in (users, books))
        )
        squared_error += np.square(predictions - labels[rows]).sum()
    yield pa.record_batch(
        {"n_scored": [len(scored_rows)], "squared_error": [squared_error]}
    )


def moments_by_id(pairs: pa.Table, partners: pa.Table, rank: int) -> Moments:
    """Compute moments from ``(id, partner, n, total, squares)`` and ``(partner, vector)`` rows.

    Yields batches of ids with their rating counts and moments. A missing partner vector is
    treated as all zeros.
    """
    vectors = np.zeros((len(partners) + 1, rank + 1))
    if len(partners):
        vectors[:-1, :rank] = to_matrix(partners["vector"])
    partner_indices = pc.index_in(
        pairs["partner"], value_set=partners["partner"].combine_chunks()
    )
    return _compute_moments(
        pairs, partner_indices.fill_null(len(partners)).to_numpy(), vectors
    )


def _compute_moments(
    pairs: pa.Table, partner_indices: np.ndarray, vectors: np.ndarray
) -> Moments:
    n, total, squares = (pairs[name].to_numpy() for name in ("n", "total", "squares"))
    ids = pairs["id"].combine_chunks()
    rank = vectors.shape[1] - 1

    for rows, valid_mask in _padded_groups(ids):
        weights = n[rows] * valid_mask
        z = vectors.take(partner_indices[rows], axis=0)
        z[:, :, rank] = total[rows] / n[rows]
        moments = (z * weights[:, :, None]).transpose(0, 2, 1) @ z
        moments[:, rank, rank] = (squares[rows] * valid_mask).sum(axis=1)
        yield ids.take(rows[:, 0]), weights.sum(axis=1), moments


def _padded_groups(ids: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch ids with similar row counts, yielding a padded row index matrix and its validity mask."""
    codes = ids.dictionary_encode().indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    sizes = np.bincount(codes)
    starts = start_offsets(sizes)
    size_buckets = np.ceil(2 * np.log2(sizes))
    for bucket in np.unique(size_buckets):
        bucket_codes = np.flatnonzero(size_buckets == bucket)
        offsets = np.arange(sizes[bucket_codes].max())
        batch_size = np.clip(PAIRS_PER_BATCH // len(offsets), 1, IDS_PER_BATCH)
        for batch in np.split(
            bucket_codes, range(batch_size, len(bucket_codes), batch_size)
        ):
            valid_mask = offsets < sizes[batch, None]
            yield order[starts[batch, None] + offsets * valid_mask], valid_mask


def solve_normal_equations(
    n_ratings: np.ndarray,
    moments: np.ndarray,
    reg: float,
    shared_gram: np.ndarray | float,
) -> np.ndarray:
    """Solve each id's normal equations, returning one solution per row."""
    rank = moments.shape[1] - 1
    system = moments[:, :rank, :rank] + shared_gram
    np.einsum("ijj->ij", system)[:] += reg * n_ratings[:, None]
    return np.linalg.solve(system, moments[:, :rank, rank:])[:, :, 0]


def solve(
    n_ratings: np.ndarray,
    moments: np.ndarray,
    reg: float,
    shared_gram: np.ndarray | float,
) -> dict:
    """Solve the regressions and return ``n_ratings``, ``features`` and ``squared_error`` columns."""
    features = solve_normal_equations(n_ratings, moments, reg, shared_gram)
    residual_weights = np.c_[features, np.full(len(features), -1.0)]
    squared_error = (
        residual_weights[:, None, :] @ moments @ residual_weights[:, :, None]
    ).ravel()
    return {
        "n_ratings": n_ratings,
        "features": from_matrix(features),
        "squared_error": np.maximum(squared_error, 0),
    }
