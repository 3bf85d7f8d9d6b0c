"""Select the search index cells to probe for each query."""

from typing import NamedTuple

import numpy as np

from nextshelf.kernels.arrays import normalize_rows

# Widens a cell's cosine bounds to allow for floating-point error.
COSINE_MARGIN = 1e-6

# Without an explicit probe count, each query probes enough cells to reach this expected recall.
TARGET_RECALL = 0.99
BISECTION_STEPS = 16


class CellIndex(NamedTuple):
    """Cell ``numbers[i]`` holds ``sizes[i]`` items within the angle ``angles[i]`` of its centroid.

    Angles are measured in the augmented space, where items have norm ``padded_to``, or up to
    ``longest`` if added later. Queries are zero in the extra dimension, so ``pivots`` stores the unit
    centroids without it. ``means`` and ``variances`` are per-dimension statistics of each cell's
    vectors. Methods take one query per row and return one column per cell.
    """

    numbers: np.ndarray
    sizes: np.ndarray
    pivots: np.ndarray
    angles: np.ndarray
    padded_to: float
    longest: float
    means: np.ndarray
    variances: np.ndarray

    def nearest(
        self, queries: np.ndarray, n_cells: int | None, n_items: int
    ) -> np.ndarray:
        """Return a mask of the top ``n_cells`` cells, extended until it covers ``n_items`` items.

        Without ``n_cells``, each query probes enough cells for an expected recall of ``TARGET_RECALL``.
        """
        cell_scores = (
            queries @ self.pivots.T if n_cells else self._lead(queries, n_items)
        )
        order = np.argsort(-cell_scores, axis=1)
        sizes = self.sizes[order]
        is_selected = np.cumsum(sizes, axis=1) - sizes < n_items
        if n_cells:
            is_selected[:, :n_cells] = True
        else:
            hits = sizes * _normal_cdf(np.take_along_axis(cell_scores, order, axis=1))
            is_selected |= (
                np.cumsum(hits, axis=1) - hits
                < TARGET_RECALL * hits.sum(axis=1)[:, None]
            )
        probe_mask = np.empty_like(is_selected)
        np.put_along_axis(probe_mask, order, is_selected, axis=1)
        return probe_mask

    def score_range(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper inner product bounds per cell, using the triangle inequality."""
        unit_queries, norms = normalize_rows(queries)
        centroid_angles = np.arccos(np.clip(unit_queries @ self.pivots.T, -1, 1))
        low = np.cos(np.minimum(centroid_angles + self.angles, np.pi)) - COSINE_MARGIN
        high = np.cos(np.maximum(centroid_angles - self.angles, 0)) + COSINE_MARGIN
        min_scale = norms[:, None] * self.padded_to
        max_scale = norms[:, None] * self.longest
        return np.minimum(low * min_scale, low * max_scale), np.maximum(
            high * min_scale, high * max_scale
        )

    def _lead(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each cell's mean score minus the ``k``-th best score, in standard deviations.

        That score is estimated by bisection, assuming normally distributed scores within each cell.
        """
        unit_queries = normalize_rows(queries)[0]
        means = unit_queries @ self.means.T
        stddevs = np.sqrt(unit_queries**2 @ self.variances.T) + COSINE_MARGIN * (
            self.longest or 1
        )
        low = (means - 7 * stddevs).min(axis=1)
        high = (means + 7 * stddevs).max(axis=1)
        for _ in range(BISECTION_STEPS):
            middle = (low + high) / 2
            is_too_low = (
                _normal_cdf((means - middle[:, None]) / stddevs) @ self.sizes > k
            )
            low = np.where(is_too_low, middle, low)
            high = np.where(is_too_low, high, middle)
        return (means - low[:, None]) / stddevs


def _normal_cdf(z: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF to within 0.001."""
    return (1 + np.tanh(z * (0.7979 + 0.0357 * z * z))) / 2
