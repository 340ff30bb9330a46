"""Gradient-boosted trees for binary classification, small enough to serialise with a task.

Spark's own boosted trees score DataFrame rows, which would require a row per DOM node and a
shuffle to regroup the nodes by page. These trees score a matrix inside the task that built it.
"""

from dataclasses import dataclass

import numpy as np

BINS = 32
L2_PENALTY = 2.0
TRIM = 0.3


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order; feature values above the split threshold go right."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 6,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Minimise the log-loss by Newton steps, growing each tree level by level on histograms."""
        edges = np.quantile(
            rows, np.arange(1, BINS + 1) / BINS, axis=0, method="lower"
        ).T
        for column, column_edges in zip(rows.T, edges, strict=True):
            if len(values := np.unique(column)) <= BINS:
                column_edges[:] = np.pad(values, (0, BINS - len(values)), mode="edge")
        edges[:, -1] = np.inf
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, rows.T, strict=True)]
        )

        features = np.zeros((n_trees, 1 << depth), np.intp)
        thresholds, leaves = np.zeros((2, n_trees, 1 << depth), rows.dtype)
        logits = np.zeros(len(rows))
        row_indices = np.arange(len(rows))
        for tree in range(n_trees):
            probs = 1 / (1 + np.exp(-logits))
            residuals, hessians = labels - probs, probs * (1 - probs)
            node = np.zeros(len(rows), np.intp)
            # Skip rows with small residuals in the split search, as they barely affect the result.
            active = np.flatnonzero(
                np.abs(residuals) >= TRIM * np.abs(residuals).mean()
            )
            bins = binned.take(active, axis=1)
            for n_nodes in 1 << np.arange(depth):
                feature, split_bin = _best_splits(
                    bins, node[active], n_nodes, residuals[active], hessians[active]
                )
                features[tree, n_nodes : 2 * n_nodes] = feature
                thresholds[tree, n_nodes : 2 * n_nodes] = edges[feature, split_bin]
                node = 2 * node + (binned[feature[node], row_indices] > split_bin[node])
            residual_sum, hessian_sum = (
                np.bincount(node, stat, 1 << depth) for stat in (residuals, hessians)
            )
            leaves[tree] = learning_rate * residual_sum / (hessian_sum + L2_PENALTY)
            logits += leaves[tree, node]
        return cls(features, thresholds, leaves)

    def logits(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for every row."""
        n_leaves = self.leaves.shape[1]
        values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        total = np.zeros(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.limits, self.leaves, strict=True
        ):
            node = np.ones(len(rows), np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (
                    values[row_offsets + features[node]] > thresholds[node]
                )
            total += leaves[node - n_leaves]
        return total


def _best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and the bin to split after; the last bin means no split."""
    histogram_indices = binned + node * BINS

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(idx, values, n_nodes * BINS).reshape(-1, BINS)
            for idx in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_residual = build_cumulative_histograms(residuals)
    left_hessian = build_cumulative_histograms(hessians)
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    gains = left_residual**2 / (left_hessian + L2_PENALTY) + right_residual**2 / (
        right_hessian + L2_PENALTY
    )
    gains[..., -1] += 1e-6
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), BINS)
