"""Count the items in a block that outrank a target item for a given query."""

import numpy as np
import pyarrow as pa

from nextshelf.kernels.arrays import (
    rowwise_dot,
    group_row_indices,
    start_offsets,
    to_matrix,
)
from nextshelf.kernels.scoring import SCORES_PER_BATCH, ItemBlock, Queries

# Above roughly this many thresholds, sorting the scores is cheaper than scanning them for each.
COMPARISONS_PER_SORT = 16


def with_target(pairs: Queries) -> Queries:
    """Replace ``item_vector`` with its ``target`` score, using the same summation as other scores."""
    targets = rowwise_dot(to_matrix(pairs["vector"]), to_matrix(pairs["item_vector"]))
    return pairs.drop_columns("item_vector").append_column("target", pa.array(targets))


def count_ranked_ahead(block: ItemBlock, pairs: Queries) -> np.ndarray:
    """Count higher-ranked items per ``(query, vector, item, target)`` row; ties go to the lower id.

    Each query is scored once against the block's distinct vectors. Those clearly above the target
    are counted directly, and only those within floating-point tolerance of it are rescored.
    """
    vectors = to_matrix(pairs["vector"])
    items = np.asarray(pairs["item"])
    targets = np.asarray(pairs["target"])
    tolerances = np.linalg.norm(vectors, axis=1) * block.scale * block.slack(np.float64)
    bounds = np.stack([targets + tolerances, targets - tolerances])
    n_lower_ids = np.searchsorted(block.id_values, items)
    in_block = np.searchsorted(block.id_values, items, "right") - n_lower_ids

    grouped_rows, sizes = block.copies
    starts = start_offsets(sizes)
    groups = np.repeat(np.arange(len(sizes)), sizes)
    distinct = block.vectors[grouped_rows[starts]]
    member_keys = groups * block.size + grouped_rows

    def count_near_ties_ahead(row: int, approx_scores: np.ndarray) -> int:
        near_ties = np.flatnonzero(
            (approx_scores <= bounds[0, row]) & (approx_scores > bounds[1, row])
        )
        margin = (
            rowwise_dot(vectors[np.full_like(near_ties, row)], distinct[near_ties])
            - targets[row]
        )
        n_lower = (
            np.searchsorted(member_keys, near_ties * block.size + n_lower_ids[row])
            - starts[near_ties]
        )
        return sizes[near_ties][margin > 0].sum() + n_lower[margin == 0].sum()

    # All items tie for a zero query vector, so its count is just the number of lower ids.
    counts = n_lower_ids.copy()
    by_query = [
        rows for rows in group_row_indices(pairs["query"]) if tolerances[rows[0]] > 0
    ]
    batch_size = 1 + SCORES_PER_BATCH // len(distinct)
    for start in range(0, len(by_query), batch_size):
        batch = by_query[start : start + batch_size]
        for rows, approx_scores in zip(
            batch, vectors[[rows[0] for rows in batch]] @ distinct.T
        ):
            counts[rows], max_counts = _count_above(
                approx_scores[groups], bounds[:, rows]
            )
            for row in rows[max_counts - counts[rows] > in_block[rows]]:
                counts[row] += count_near_ties_ahead(row, approx_scores)
    return counts


def _count_above(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    if thresholds.size > COMPARISONS_PER_SORT:
        return len(scores) - np.searchsorted(np.sort(scores), thresholds, "right")
    return np.reshape(
        [np.count_nonzero(scores > t) for t in thresholds.flat], thresholds.shape
    )
