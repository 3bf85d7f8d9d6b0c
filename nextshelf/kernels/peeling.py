"""K-core peeling: iteratively remove low-degree nodes from one partition of a bipartite graph."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from nextshelf.kernels.arrays import concat_ranges, start_offsets


def peel(
    endpoints: Sequence[pa.ChunkedArray], degree_slacks: Sequence[np.ndarray]
) -> list[tuple[pa.Array, np.ndarray]]:
    """Return the removed node ids and their initial degree slack for each side of the graph.

    Both arguments have one column per side and one row per edge. A node is removed once it has lost
    more edges than its slack allows, which in turn decrements each neighbour's remaining slack.
    """
    sides = [column.combine_chunks().dictionary_encode() for column in endpoints]
    n_left = len(sides[0].dictionary)
    left = sides[0].indices.to_numpy()
    right = sides[1].indices.to_numpy() + n_left
    nodes = np.r_[left, right]
    neighbours = np.r_[right, left][np.argsort(nodes)]
    degrees = np.bincount(nodes)
    starts = start_offsets(degrees)
    initial_slack = np.empty(len(degrees), np.int64)
    initial_slack[nodes] = np.concatenate(degree_slacks)

    remaining_slack = initial_slack.copy()
    is_removed = initial_slack < 0
    frontier = np.flatnonzero(is_removed)
    while len(frontier):
        affected = neighbours[concat_ranges(starts[frontier], degrees[frontier])]
        np.subtract.at(remaining_slack, affected, 1)
        frontier = np.unique(
            affected[(remaining_slack[affected] < 0) & ~is_removed[affected]]
        )
        is_removed[frontier] = True
    by_side = zip(
        sides, np.split(is_removed, [n_left]), np.split(initial_slack, [n_left])
    )
    return [
        (side.dictionary.filter(mask), slack[mask]) for side, mask, slack in by_side
    ]
