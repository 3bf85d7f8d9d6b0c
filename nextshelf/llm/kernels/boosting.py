"""Histogram-based gradient-boosted trees for binary classification (Chen and Guestrin, 2016)."""

from dataclasses import dataclass

import numpy as np

from nextshelf.llm.kernels.calibration import sigmoid

N_BINS = 32
LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A binary decision tree with all leaves at the same depth.

    ``splits`` holds each node's feature and threshold, per level. Rows above a threshold go right.
    """

    splits: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        node = np.zeros(len(samples), np.int64)
        for features, thresholds in self.splits:
            node = 2 * node + (
                samples[np.arange(len(samples)), features[node]] > thresholds[node]
            )
        return self.leaves[node]


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_rounds: int,
    depth: int,
    learning_rate: float,
) -> list[Tree]:
    """Fit trees whose predictions sum to log-odds. Each is a Newton step on the logistic loss."""
    edges = np.stack([_bin_edges(feature) for feature in samples.T])
    bins = np.stack(
        [np.searchsorted(e, feature) for e, feature in zip(edges, samples.T)], axis=1
    )
    trees, margins = [], np.zeros(len(samples))
    for _ in range(n_rounds):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                bins,
                edges,
                learning_rate * (labels - probs),
                probs * (1 - probs),
                depth,
            )
        )
        margins += trees[-1].predict(samples)
    return trees


def _bin_edges(feature: np.ndarray) -> np.ndarray:
    return np.quantile(np.unique(feature), np.linspace(0, 1, N_BINS), method="nearest")


def _grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    neg_gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    n_samples, n_features = bins.shape
    flat_bins = bins + N_BINS * np.arange(n_features)
    weights = [np.repeat(values, n_features) for values in (neg_gradients, hessians)]
    splits, node = [], np.zeros(n_samples, np.int64)
    for n_nodes in 2 ** np.arange(depth):
        hist_indices = (flat_bins + edges.size * node[:, None]).ravel()
        grad_sum, hess_sum = (
            np.bincount(hist_indices, w, n_nodes * edges.size)
            .reshape(n_nodes, -1, N_BINS)
            .cumsum(axis=2)
            for w in weights
        )
        gain = grad_sum**2 / (hess_sum + LEAF_L2_PENALTY)
        gain += (grad_sum[..., -1:] - grad_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + LEAF_L2_PENALTY
        )
        features, split_bins = np.divmod(
            gain.reshape(n_nodes, -1).argmax(axis=1), N_BINS
        )
        splits.append((features, edges[features, split_bins]))
        node = 2 * node + (
            bins[np.arange(n_samples), features[node]] > split_bins[node]
        )
    grad_sum, hess_sum = (
        np.bincount(node, values, 2**depth) for values in (neg_gradients, hessians)
    )
    return Tree(splits, grad_sum / (hess_sum + LEAF_L2_PENALTY))
