"""Array-backed decision trees, and the split gain and leaf value computations for gradient boosting."""

from dataclasses import dataclass
from functools import cache

import numpy as np

# Added to every Hessian sum to prevent extreme leaf values when a leaf's predictions are close to 0 or 1.
L2_PENALTY = 1.0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of equal depth, with one array row per tree. Node `n` has children `2n + 1` and `2n + 2`.

    Attributes:
        features: The split feature of each internal node.
        limits: The split thresholds. Greater values go to the right child. Infinite for unsplit nodes.
        gains: The loss reduction of each split.
        values: Each leaf's contribution to the margin.
    """

    features: np.ndarray
    limits: np.ndarray
    gains: np.ndarray
    values: np.ndarray

    @classmethod
    def unsplit(cls, n_trees: int, depth: int) -> "Forest":
        """Return trees with no splits and zero leaf values. Every row is routed to the first leaf."""
        split_shape = (n_trees, 2**depth - 1)
        return cls(
            np.zeros(split_shape, np.int64),
            np.full(split_shape, np.inf),
            np.zeros(split_shape),
            np.zeros((n_trees, 2**depth)),
        )

    @property
    def depth(self) -> int:
        """The number of splits on the path from the root to a leaf."""
        return self.values.shape[1].bit_length() - 1

    def descend(self, rows: np.ndarray, trees: np.ndarray, level: int) -> np.ndarray:
        """Return the node that each row reaches at `level` in each of `trees`, indexed from the left."""
        return self._nodes(rows, trees, level).astype(np.int64)

    def steps(self, rows: np.ndarray, trees: np.ndarray | None = None) -> np.ndarray:
        """Return each row's margin contribution from each of `trees` (all trees by default)."""
        trees = np.arange(len(self.values)) if trees is None else trees
        outputs = np.empty((len(trees), len(rows)))
        for tree, leaves, tree_output in zip(
            trees, self._nodes(rows, trees, self.depth), outputs, strict=True
        ):
            self.values[tree].take(leaves, out=tree_output, mode="clip")
        return outputs

    def _nodes(self, rows: np.ndarray, trees: np.ndarray, level: int) -> np.ndarray:
        """Implement `descend` with row bitmasks. Each split is evaluated once on a whole column and cached across trees."""
        columns = np.ascontiguousarray(rows.T)

        @cache
        def exceeds_threshold(feature: int, threshold: float) -> np.ndarray:
            # A float threshold would upcast a binned uint8 column to float.
            return np.packbits(
                columns[feature]
                > (int(min(threshold, 255)) if columns.dtype == np.uint8 else threshold)
            )

        nodes = np.zeros((len(trees), len(rows)), np.min_scalar_type(2**level - 1))
        for tree, tree_nodes in zip(trees, nodes, strict=True):
            splits = list(
                zip(
                    self.features[tree].tolist(),
                    self.limits[tree].tolist(),
                    strict=True,
                )
            )
            node_masks = np.packbits(np.ones((1, len(rows)), bool), axis=1)
            for width in (2**depth for depth in range(level)):
                right_masks = node_masks & [
                    exceeds_threshold(*split)
                    for split in splits[width - 1 : 2 * width - 1]
                ]
                tree_nodes += tree_nodes + np.unpackbits(
                    np.bitwise_or.reduce(right_masks), count=len(rows)
                )
                node_masks = np.hstack([node_masks ^ right_masks, right_masks]).reshape(
                    2 * width, node_masks.shape[1]
                )
        return nodes


def compute_split_gains(
    histograms: np.ndarray, bin_offsets: np.ndarray, min_leaf_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gain of splitting each node after each bin, and the row counts of the left and right children.

    `histograms` holds the gradient sums, Hessian sums and row counts by node and bin. The bins of feature `f` start
    at `bin_offsets[f]`.
    """
    totals = histograms[:, :, : bin_offsets[1]].sum(axis=2, keepdims=True)
    # Each feature's bins sum to the node totals, so subtracting the totals resets the cumulative sum between features.
    adjusted = histograms.copy()
    adjusted[:, :, bin_offsets[1:-1]] -= totals
    left = adjusted.cumsum(axis=2)
    right = totals - left
    gains = sum(
        child[0] ** 2 / (child[1] + L2_PENALTY) for child in (left, right)
    ) - totals[0] ** 2 / (totals[1] + L2_PENALTY)
    child_counts = np.stack([left[2], right[2]], axis=2)
    return gains * (np.minimum(left[2], right[2]) >= min_leaf_rows), child_counts


def compute_leaf_values(
    gradients: np.ndarray, hessians: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Compute leaf values with one Newton step per tree in sequence, as if gradients were recomputed between trees.

    `gradients[t, a]` sums over leaf `a` of tree `t`, and `hessians[t, a, u, b]` over the rows of that leaf that are
    also in leaf `b` of tree `u`. These cross terms correct the gradients for the updates made by earlier trees.
    """
    leaf_values = np.zeros_like(gradients)
    for tree, tree_hessians in enumerate(hessians):
        updated_gradients = gradients[tree] + (tree_hessians * leaf_values).sum(
            axis=(1, 2)
        )
        leaf_values[tree] = (
            -learning_rate
            * updated_gradients
            / (tree_hessians[:, tree].diagonal() + L2_PENALTY)
        )
    return leaf_values
